with e as (
  select r.seq, r.wallet_address, r.action, cast(e.i - 1 as integer) as position,
         json_extract_string(e.el, '$.hash') as hash, json_extract_string(e.el, '$.from') as from_address,
         json_extract_string(e.el, '$.to') as to_address, json_extract_string(e.el, '$.value') as value,
         json_extract_string(e.el, '$.gasUsed') as gas_used, json_extract_string(e.el, '$.gasPrice') as gas_price,
         json_extract_string(e.el, '$.timeStamp') as time_stamp,
         json_extract_string(e.el, '$.blockNumber') as block_number,
         json_extract_string(e.el, '$.isError') as is_error,
         json_extract_string(e.el, '$.tokenDecimal') as token_decimal,
         json_extract_string(e.el, '$.tokenName') as token_name,
         json_extract_string(e.el, '$.tokenSymbol') as token_symbol,
         json_extract_string(e.el, '$.contractAddress') as contract_address
  from (select * from explorer_responses
        where coalesce(json_valid(body), false) and json_type(body) = 'OBJECT'
          and json_extract_string(body, '$.status') = '1' and json_type(body, '$.result') = 'ARRAY') r,
       (select unnest(json_extract(r.body, '$.result[*]')) as el,
               generate_subscripts(json_extract(r.body, '$.result[*]'), 1) as i) e
), d as (
  select distinct a as address
  from (select lower(from_address) as a from e union all select lower(to_address) from e) x
  where a is not null and length(a) = 42
), p as (
  select doc_id,
         json_extract_string(doc, '$.hash') as hash,
         json_extract_string(doc, '$.wallet_address') as wallet_address,
         json_extract_string(doc, '$.from_address') as from_address,
         json_extract_string(doc, '$.to_address') as to_address,
         try_cast(case when json_type(doc, '$.value_eth') = 'OBJECT' then json_extract_string(doc, '$.value_eth."$numberDecimal"')
            when json_type(doc, '$.value_eth') in ('DOUBLE', 'UBIGINT', 'BIGINT')
              then regexp_extract(doc, '"value_eth"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
            else json_extract_string(doc, '$.value_eth') end as decimal(38, 18)) as value_eth,
         cast(try_cast(case when json_type(doc, '$.gas_used') = 'OBJECT' then json_extract_string(doc, '$.gas_used."$numberDecimal"')
            when json_type(doc, '$.gas_used') in ('DOUBLE', 'UBIGINT', 'BIGINT')
              then regexp_extract(doc, '"gas_used"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
            else json_extract_string(doc, '$.gas_used') end as decimal(38, 0)) as bigint) as gas_used,
         cast(try_cast(case when json_type(doc, '$.gas_price') = 'OBJECT' then json_extract_string(doc, '$.gas_price."$numberDecimal"')
            when json_type(doc, '$.gas_price') in ('DOUBLE', 'UBIGINT', 'BIGINT')
              then regexp_extract(doc, '"gas_price"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
            else json_extract_string(doc, '$.gas_price') end as decimal(38, 0)) as bigint) as gas_price,
         cast(cast(json_extract_string(doc, '$.timestamp."$date"') as timestamptz) as timestamp) as "timestamp",
         cast(try_cast(case when json_type(doc, '$.block_number') = 'OBJECT' then json_extract_string(doc, '$.block_number."$numberDecimal"')
            when json_type(doc, '$.block_number') in ('DOUBLE', 'UBIGINT', 'BIGINT')
              then regexp_extract(doc, '"block_number"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
            else json_extract_string(doc, '$.block_number') end as decimal(38, 0)) as bigint) as block_number,
         try_cast(json_extract_string(doc, '$.is_error') as boolean) as is_error,
         cast(cast(json_extract_string(doc, '$.fetched_at."$date"') as timestamptz) as timestamp) as fetched_at
  from raw_transactions
), s as (select * from p where hash is not null and hash <> '')
select d.address, count(s.doc_id) as tx_count
from d left join s on s.from_address = d.address or s.to_address = d.address
group by d.address
