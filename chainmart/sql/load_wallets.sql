with s as (
  select doc_id, address,
         cast(cast(json_extract_string(doc, '$.added_at."$date"') as timestamptz) as timestamp) as added_at,
         cast(cast(json_extract_string(doc, '$.last_updated."$date"') as timestamptz) as timestamp) as last_updated,
         coalesce(try_cast(json_extract_string(doc, '$.transaction_count') as integer), 0) as transaction_count
  from (select *, json_extract_string(doc, '$.address') as address from raw_wallets) r
  where address is not null and address <> '' and length(address) <= 42
), batch as (
  select * from (select *, row_number() over (partition by address order by last_updated desc nulls last,
                                                                            doc_id desc) as rn from s) x
  where rn = 1
)
select w.id, w.address,
       case when b.address is not null then b.transaction_count else w.transaction_count end as transaction_count,
       w.added_at,
       case when b.address is not null then b.last_updated else w.last_updated end as last_updated,
       case when b.address is not null then timestamp '2024-05-03 00:00:00' else w.loaded_at end as loaded_at
from dw_wallets w left join batch b on w.address = b.address
union all
select (select coalesce(max(id), 0) from dw_wallets) + row_number() over (order by address) as id, address,
       transaction_count, added_at, last_updated, timestamp '2024-05-03 00:00:00'
from batch
where address not in (select address from dw_wallets)
