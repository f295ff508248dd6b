with p as (
  select doc_id, json_extract_string(doc, '$.address') as address,
         cast(cast(json_extract_string(doc, '$.added_at."$date"') as timestamptz) as timestamp) as added_at,
         cast(cast(json_extract_string(doc, '$.last_updated."$date"') as timestamptz) as timestamp) as last_updated,
         try_cast(json_extract_string(doc, '$.transaction_count') as integer) as transaction_count
  from raw_wallets
), r as (
  select cast(row_number() over (order by address asc nulls first, doc_id asc) as integer) as rank, *,
         count(*) over () as total_count
  from p
)
select rank, doc_id, address, added_at, last_updated, transaction_count, total_count from r where rank <= 100
