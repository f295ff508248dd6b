with o as (
  select seq, lower(wallet_address) as address, landed_at,
         cast(json_array_length(body, '$.result') as integer) as row_count
  from explorer_responses
  where action = 'txlist' and coalesce(json_valid(body), false) and json_type(body) = 'OBJECT'
    and json_extract_string(body, '$.status') = '1' and json_type(body, '$.result') = 'ARRAY'
), latest as (
  select * from (select *, row_number() over (partition by address order by seq desc) as rn from o) x where rn = 1
), docs as (
  select doc_id, json_extract_string(doc, '$.address') as address,
         cast(cast(json_extract_string(doc, '$.last_updated."$date"') as timestamptz) as timestamp) as last_updated,
         coalesce(try_cast(json_extract_string(doc, '$.transaction_count') as integer), 0) as transaction_count
  from raw_wallets
), first_doc as (
  select address, min(doc_id) as doc_id from docs where address is not null group by address
)
select d.doc_id, d.address,
       case when l.address is not null and f.doc_id is not null then l.row_count else d.transaction_count end
         as transaction_count,
       case when l.address is not null and f.doc_id is not null then l.landed_at else d.last_updated end
         as last_updated,
       l.address is not null and f.doc_id is not null as refreshed
from docs d
left join first_doc f on f.doc_id = d.doc_id and f.address = d.address
left join latest l on l.address = d.address
