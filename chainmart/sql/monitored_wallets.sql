with listed as (
  select address from (select json_extract_string(doc, '$.address') as address, doc_id from raw_wallets) r
  where address is not null
  order by address asc, doc_id asc
  limit 1000
), n as (
  select distinct lower(regexp_replace(address, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) as a
  from listed
), v as (select a from n where starts_with(a, '0x') and length(a) = 42 order by a limit 100)
select cast(row_number() over (order by a) as integer) as rank, a as address from v
