select 'raw_transactions' as table_name, cast(cast(json_extract_string(doc, '$.fetched_at."$date"') as timestamptz) as date) as day,
       count(*) as documents
from raw_transactions where json_extract_string(doc, '$.hash') <> ''
group by 2
union all
select 'raw_wallets', cast(cast(json_extract_string(doc, '$.last_updated."$date"') as timestamptz) as date), count(*)
from raw_wallets where json_extract_string(doc, '$.address') <> ''
group by 2
