with docs as (
  select doc_id, json_extract_string(doc, '$.address') as address,
         cast(cast(json_extract_string(doc, '$.added_at."$date"') as timestamptz) as timestamp) as added_at,
         cast(cast(json_extract_string(doc, '$.last_updated."$date"') as timestamptz) as timestamp) as last_updated,
         coalesce(try_cast(json_extract_string(doc, '$.transaction_count') as integer), 0) as transaction_count,
         try_cast(json_extract_string(doc, '$.balance_eth') as double) as balance_eth
  from raw_wallets
), wanted as (
  select distinct lower(address) as address from wallet_requests
  where kind = 'register' and starts_with(lower(address), '0x') and length(address) = 42
), first_doc as (
  select address, min(doc_id) as doc_id from docs where address is not null group by address
), flagged as (
  select d.*, (f.doc_id is not null and w.address is not null) as reset
  from docs d
  left join first_doc f on f.doc_id = d.doc_id and f.address = d.address
  left join wanted w on w.address = d.address
)
select doc_id, address,
       case when reset then timestamp '2024-05-03 00:00:00' else added_at end as added_at,
       case when reset then timestamp '2024-05-03 00:00:00' else last_updated end as last_updated,
       case when reset then 0 else transaction_count end as transaction_count,
       case when reset then 0.0 else balance_eth end as balance_eth,
       reset as registered, false as is_new
from flagged
union all
select null, address, timestamp '2024-05-03 00:00:00', timestamp '2024-05-03 00:00:00', 0, 0.0, true, true
from wanted where address not in (select address from docs where address is not null)
