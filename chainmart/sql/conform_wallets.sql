with s as (
  select doc_id, address,
         cast(cast(json_extract_string(doc, '$.added_at."$date"') as timestamptz) as timestamp) as added_at,
         cast(cast(json_extract_string(doc, '$.last_updated."$date"') as timestamptz) as timestamp) as last_updated,
         coalesce(try_cast(json_extract_string(doc, '$.transaction_count') as integer), 0) as transaction_count
  from (select *, json_extract_string(doc, '$.address') as address from raw_wallets) r
  where address is not null and address <> ''
)
select doc_id, address, transaction_count, added_at, last_updated, timestamp '2024-05-03 00:00:00' as loaded_at,
       case when length(address) > 42 then 'address longer than 42' end as reject_reason
from s
