with s as (
  select doc_id, address,
         cast(cast(json_extract_string(doc, '$.added_at."$date"') as timestamptz) as timestamp) as added_at,
         cast(cast(json_extract_string(doc, '$.last_updated."$date"') as timestamptz) as timestamp) as last_updated,
         coalesce(try_cast(json_extract_string(doc, '$.transaction_count') as integer), 0) as transaction_count
  from (select *, json_extract_string(doc, '$.address') as address from raw_wallets) r
  where address is not null and address <> ''
), first_doc as (
  select * from (select *, row_number() over (partition by address order by doc_id) as rn from s) x where rn = 1
)
select r.request_id, r.address as requested, f.doc_id is not null as found, f.doc_id, f.transaction_count,
       f.added_at, f.last_updated
from wallet_requests r left join first_doc f on f.address = lower(r.address)
where r.kind = 'lookup'
