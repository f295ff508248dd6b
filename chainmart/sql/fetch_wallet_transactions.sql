with p as (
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
), w as (
  select doc_id, try_cast(case when json_type(doc, '$.value_wei') = 'OBJECT' then json_extract_string(doc, '$.value_wei."$numberDecimal"')
            when json_type(doc, '$.value_wei') in ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
              then regexp_extract(doc, '"value_wei"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
            else json_extract_string(doc, '$.value_wei') end as decimal(38, 0)) as value_wei from raw_transactions
), stored as (
  select * from (
    select p.hash, p.wallet_address, p.from_address, p.to_address, p.value_eth, w.value_wei, p.gas_used,
           p.gas_price, p."timestamp", p.block_number, coalesce(p.is_error, false) as is_error, p.fetched_at,
           row_number() over (partition by p.hash order by p.fetched_at desc nulls last, p.doc_id desc) as rn
    from p join w on p.doc_id = w.doc_id
    where p.hash is not null and p.hash <> '') x
  where rn = 1
), fetched as (
  select * from (
    select hash, wallet_address, from_address, to_address, value_eth, value_wei, gas_used, gas_price, "timestamp",
           block_number, is_error, fetched_at,
           row_number() over (partition by hash order by seq desc, position desc) as rn
    from (with e as (
  select x.*, r.landed_at
  from (select r.seq, r.wallet_address, r.action, cast(e.i - 1 as integer) as position,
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
               generate_subscripts(json_extract(r.body, '$.result[*]'), 1) as i) e) x join explorer_responses r on r.seq = x.seq
  where x.action = 'txlist'
), c as (
  select *,
         nullif(concat_ws('; ',
           case when hash is null then 'missing hash' end,
           case when from_address is null then 'missing from_address' end,
           case when to_address is null then 'missing to_address' end,
           case when value is null then 'missing value' end,
           case when gas_used is null then 'missing gas_used' end,
           case when gas_price is null then 'missing gas_price' end,
           case when time_stamp is null then 'missing time_stamp' end,
           case when block_number is null then 'missing block_number' end,
           case when is_error is null then 'missing is_error' end,
           case when value is not null and not regexp_full_match(value, '[0-9]+') then 'value not a plain integer' end,
           case when gas_used is not null and not regexp_full_match(gas_used, '[0-9]+') then 'gas_used not a plain integer' end,
           case when gas_price is not null and not regexp_full_match(gas_price, '[0-9]+') then 'gas_price not a plain integer' end,
           case when time_stamp is not null and not regexp_full_match(time_stamp, '[0-9]+') then 'time_stamp not a plain integer' end,
           case when block_number is not null and not regexp_full_match(block_number, '[0-9]+') then 'block_number not a plain integer' end,
           case when regexp_full_match(gas_used, '[0-9]+') and try_cast(gas_used as bigint) is null then 'gas_used out of range' end,
           case when regexp_full_match(gas_price, '[0-9]+') and try_cast(gas_price as bigint) is null then 'gas_price out of range' end,
           case when regexp_full_match(time_stamp, '[0-9]+') and try_cast(time_stamp as bigint) is null then 'time_stamp out of range' end,
           case when regexp_full_match(block_number, '[0-9]+') and try_cast(block_number as bigint) is null then 'block_number out of range' end,
           case when regexp_full_match(value, '[0-9]+') and length(value) > 38 then 'value needs more than 38 digits' end
         ), '') as reject_reason
  from e
)
select seq, position, hash, lower(wallet_address) as wallet_address,
       case when reject_reason is null then lower(from_address) end as from_address,
       case when reject_reason is null then nullif(lower(to_address), '') end as to_address,
       case when reject_reason is null and length(ltrim(value, '0')) <= 37
            then cast(case when length(value) > 18 then substr(value, 1, length(value) - 18) else '0' end || '.'
                      || right('000000000000000000' || value, 18) as decimal(38, 18)) end as value_eth,
       case when reject_reason is null then try_cast(value as decimal(38, 0)) end as value_wei,
       case when reject_reason is null then cast(gas_used as bigint) end as gas_used,
       case when reject_reason is null then cast(gas_price as bigint) end as gas_price,
       case when reject_reason is null then timestamp '1970-01-01 00:00:00' + to_seconds(cast(time_stamp as bigint)) end
         as "timestamp",
       case when reject_reason is null then cast(block_number as bigint) end as block_number,
       case when reject_reason is null then is_error = '1' end as is_error,
       landed_at as fetched_at, reject_reason
from c) nt
    where reject_reason is null and hash is not null) x
  where rn = 1
)
select hash, wallet_address, from_address, to_address, value_eth, value_wei, gas_used, gas_price, "timestamp",
       block_number, is_error, fetched_at
from fetched
union all
select hash, wallet_address, from_address, to_address, value_eth, value_wei, gas_used, gas_price, "timestamp",
       block_number, is_error, fetched_at
from stored where hash not in (select hash from fetched)
