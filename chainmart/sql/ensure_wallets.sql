with s as (
  select doc_id, address,
         cast(cast(json_extract_string(doc, '$.added_at."$date"') as timestamptz) as timestamp) as added_at,
         cast(cast(json_extract_string(doc, '$.last_updated."$date"') as timestamptz) as timestamp) as last_updated,
         coalesce(try_cast(json_extract_string(doc, '$.transaction_count') as integer), 0) as transaction_count
  from (select *, json_extract_string(doc, '$.address') as address from raw_wallets) r
  where address is not null and address <> ''
)
select distinct lower(address) as address, timestamp '2024-05-03 00:00:00' as added_at,
       timestamp '2024-05-03 00:00:00' as last_updated, 0 as transaction_count
from wallet_requests
where kind = 'fetch' and address is not null and lower(address) not in (select address from s)
