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
), extra as (
  select doc_id, doc, try_cast(case when json_type(doc, '$.value_wei') = 'OBJECT' then json_extract_string(doc, '$.value_wei."$numberDecimal"')
            when json_type(doc, '$.value_wei') in ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
              then regexp_extract(doc, '"value_wei"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
            else json_extract_string(doc, '$.value_wei') end as decimal(38, 0)) as value_wei,
         json_extract_string(doc, '$.value_raw') as value_raw, json_extract_string(doc, '$.token_name') as token_name,
         json_extract_string(doc, '$.token_symbol') as token_symbol,
         json_extract_string(doc, '$.contract_address') as contract_address
  from raw_transactions
), docs as (
  select p.hash, p.wallet_address, p.from_address, p.to_address, p.value_eth, e.value_wei, e.value_raw, p.gas_used,
         p.gas_price, p."timestamp", p.block_number, p.is_error, e.token_name, e.token_symbol, e.contract_address,
         p.fetched_at, e.doc, p.doc_id
  from p join extra e on p.doc_id = e.doc_id
  where p.hash is not null and p.hash <> ''
), strict as (
  select * from (with e as (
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
from c
) s where reject_reason is null and hash is not null
), token as (
  select * from (with e as (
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
  where x.action = 'tokentx'
), c as (
  select *, coalesce(try_cast(token_decimal as integer), 18) as decimals,
         nullif(concat_ws('; ',
           case when value is not null and not regexp_full_match(value, '[0-9]+') then 'value not a plain integer' end,
           case when gas_used is not null and not regexp_full_match(gas_used, '[0-9]+') then 'gas_used not a plain integer' end,
           case when gas_price is not null and not regexp_full_match(gas_price, '[0-9]+') then 'gas_price not a plain integer' end,
           case when time_stamp is not null and not regexp_full_match(time_stamp, '[0-9]+') then 'time_stamp not a plain integer' end,
           case when block_number is not null and not regexp_full_match(block_number, '[0-9]+') then 'block_number not a plain integer' end,
           case when regexp_full_match(gas_used, '[0-9]+') and try_cast(gas_used as bigint) is null then 'gas_used out of range' end,
           case when regexp_full_match(gas_price, '[0-9]+') and try_cast(gas_price as bigint) is null then 'gas_price out of range' end,
           case when regexp_full_match(time_stamp, '[0-9]+') and try_cast(time_stamp as bigint) is null then 'time_stamp out of range' end,
           case when regexp_full_match(block_number, '[0-9]+') and try_cast(block_number as bigint) is null then 'block_number out of range' end,
           case when token_decimal is not null and not regexp_full_match(token_decimal, '[0-9]+')
                then 'token_decimal not a plain integer' end,
           case when regexp_full_match(token_decimal, '[0-9]+') and try_cast(token_decimal as integer) is null
                then 'token_decimal out of range' end), '') as reject_reason
  from e
)
select seq, position, hash, lower(wallet_address) as wallet_address,
       case when reject_reason is null then coalesce(lower(from_address), '') end as from_address,
       case when reject_reason is null then coalesce(lower(to_address), '') end as to_address,
       case when reject_reason is null then coalesce(value, '0') end as value_raw,
       case when reject_reason is null and regexp_full_match(coalesce(value, '0'), '[0-9]+')
                 and length(ltrim(coalesce(value, '0'), '0')) - decimals <= 19
            then cast(round(cast(case when length(coalesce(value, '0')) > decimals
                                      then substr(coalesce(value, '0'), 1, length(coalesce(value, '0')) - decimals)
                                      else '0' end || '.' ||
                                 right(repeat('0', decimals) || coalesce(value, '0'), decimals) || '0' as decimal(38, 20)), 18)
                      as decimal(38, 18)) end as value_eth,
       case when reject_reason is null then coalesce(cast(gas_used as bigint), 0) end as gas_used,
       case when reject_reason is null then coalesce(cast(gas_price as bigint), 0) end as gas_price,
       case when reject_reason is null
            then timestamp '1970-01-01 00:00:00' + to_seconds(coalesce(cast(time_stamp as bigint), 0)) end as "timestamp",
       case when reject_reason is null then coalesce(cast(block_number as bigint), 0) end as block_number,
       case when reject_reason is null then false end as is_error,
       case when reject_reason is null then coalesce(token_name, '') end as token_name,
       case when reject_reason is null then coalesce(token_symbol, '') end as token_symbol,
       case when reject_reason is null then coalesce(contract_address, '') end as contract_address,
       landed_at as fetched_at, reject_reason
from c
) t where reject_reason is null and hash is not null
), writers as (
  select hash, cast(wallet_address as varchar) as wallet_address, cast(from_address as varchar) as from_address, cast(to_address as varchar) as to_address, cast(value_eth as decimal(38, 18)) as value_eth, cast(value_wei as decimal(38, 0)) as value_wei, cast(value_raw as varchar) as value_raw, cast(gas_used as bigint) as gas_used, cast(gas_price as bigint) as gas_price, cast("timestamp" as timestamp) as "timestamp", cast(block_number as bigint) as block_number, cast(is_error as boolean) as is_error, cast(token_name as varchar) as token_name, cast(token_symbol as varchar) as token_symbol, cast(contract_address as varchar) as contract_address, cast(fetched_at as timestamp) as fetched_at, json_exists(doc, '$.wallet_address') as set_wallet_address, json_exists(doc, '$.from_address') as set_from_address, json_exists(doc, '$.to_address') as set_to_address, json_exists(doc, '$.value_eth') as set_value_eth, json_exists(doc, '$.value_wei') as set_value_wei, json_exists(doc, '$.value_raw') as set_value_raw, json_exists(doc, '$.gas_used') as set_gas_used, json_exists(doc, '$.gas_price') as set_gas_price, json_exists(doc, '$.timestamp') as set_timestamp, json_exists(doc, '$.block_number') as set_block_number, json_exists(doc, '$.is_error') as set_is_error, json_exists(doc, '$.token_name') as set_token_name, json_exists(doc, '$.token_symbol') as set_token_symbol, json_exists(doc, '$.contract_address') as set_contract_address, json_exists(doc, '$.fetched_at') as set_fetched_at,
         {'g': 0, 't': coalesce(fetched_at, timestamp '0001-01-01 00:00:00'), 'd': doc_id, 's': cast(null as bigint),
          'p': cast(null as integer)} as o
  from docs
  union all
  select hash, cast(wallet_address as varchar) as wallet_address, cast(from_address as varchar) as from_address, cast(to_address as varchar) as to_address, cast(value_eth as decimal(38, 18)) as value_eth, cast(value_wei as decimal(38, 0)) as value_wei, cast(null as varchar) as value_raw, cast(gas_used as bigint) as gas_used, cast(gas_price as bigint) as gas_price, cast("timestamp" as timestamp) as "timestamp", cast(block_number as bigint) as block_number, cast(is_error as boolean) as is_error, cast(null as varchar) as token_name, cast(null as varchar) as token_symbol, cast(null as varchar) as contract_address, cast(fetched_at as timestamp) as fetched_at, true as set_wallet_address, true as set_from_address, true as set_to_address, true as set_value_eth, true as set_value_wei, false as set_value_raw, true as set_gas_used, true as set_gas_price, true as set_timestamp, true as set_block_number, true as set_is_error, false as set_token_name, false as set_token_symbol, false as set_contract_address, true as set_fetched_at, {'g': 1, 't': cast(null as timestamp), 'd': cast(null as varchar), 's': seq, 'p': position} as o from strict
  union all
  select hash, cast(wallet_address as varchar) as wallet_address, cast(from_address as varchar) as from_address, cast(to_address as varchar) as to_address, cast(value_eth as decimal(38, 18)) as value_eth, cast(null as decimal(38, 0)) as value_wei, cast(value_raw as varchar) as value_raw, cast(gas_used as bigint) as gas_used, cast(gas_price as bigint) as gas_price, cast("timestamp" as timestamp) as "timestamp", cast(block_number as bigint) as block_number, cast(is_error as boolean) as is_error, cast(token_name as varchar) as token_name, cast(token_symbol as varchar) as token_symbol, cast(contract_address as varchar) as contract_address, cast(fetched_at as timestamp) as fetched_at, true as set_wallet_address, true as set_from_address, true as set_to_address, true as set_value_eth, false as set_value_wei, true as set_value_raw, true as set_gas_used, true as set_gas_price, true as set_timestamp, true as set_block_number, true as set_is_error, true as set_token_name, true as set_token_symbol, true as set_contract_address, true as set_fetched_at, {'g': 1, 't': cast(null as timestamp), 'd': cast(null as varchar), 's': seq, 'p': position} as o from token
)
select hash, arg_max_null(wallet_address, o) filter (where set_wallet_address) as wallet_address, arg_max_null(from_address, o) filter (where set_from_address) as from_address, arg_max_null(to_address, o) filter (where set_to_address) as to_address, arg_max_null(value_eth, o) filter (where set_value_eth) as value_eth, arg_max_null(value_wei, o) filter (where set_value_wei) as value_wei, arg_max_null(value_raw, o) filter (where set_value_raw) as value_raw, arg_max_null(gas_used, o) filter (where set_gas_used) as gas_used, arg_max_null(gas_price, o) filter (where set_gas_price) as gas_price, arg_max_null("timestamp", o) filter (where set_timestamp) as "timestamp", arg_max_null(block_number, o) filter (where set_block_number) as block_number, arg_max_null(is_error, o) filter (where set_is_error) as is_error, arg_max_null(token_name, o) filter (where set_token_name) as token_name, arg_max_null(token_symbol, o) filter (where set_token_symbol) as token_symbol, arg_max_null(contract_address, o) filter (where set_contract_address) as contract_address, arg_max_null(fetched_at, o) filter (where set_fetched_at) as fetched_at
from writers
group by hash
