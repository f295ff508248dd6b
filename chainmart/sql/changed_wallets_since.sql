with s as (
  select doc_id, address,
         cast(cast(json_extract_string(doc, '$.added_at."$date"') as timestamptz) as timestamp) as added_at,
         cast(cast(json_extract_string(doc, '$.last_updated."$date"') as timestamptz) as timestamp) as last_updated,
         coalesce(try_cast(json_extract_string(doc, '$.transaction_count') as integer), 0) as transaction_count
  from (select *, json_extract_string(doc, '$.address') as address from raw_wallets) r
  where address is not null and address <> ''
), m as (select max(mark_time) as t from sync_marks where mark_id = 'wallets')
select s.* from s where (select t from m) is null or s.last_updated > (select t from m)
