with e as (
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
  select *, nullif(concat_ws('; ',
           case when value is not null and not regexp_full_match(value, '[0-9]+') then 'value not a plain integer' end,
           case when gas_used is not null and not regexp_full_match(gas_used, '[0-9]+') then 'gas_used not a plain integer' end,
           case when gas_price is not null and not regexp_full_match(gas_price, '[0-9]+') then 'gas_price not a plain integer' end,
           case when time_stamp is not null and not regexp_full_match(time_stamp, '[0-9]+') then 'time_stamp not a plain integer' end,
           case when block_number is not null and not regexp_full_match(block_number, '[0-9]+') then 'block_number not a plain integer' end,
           case when regexp_full_match(gas_used, '[0-9]+') and try_cast(gas_used as bigint) is null then 'gas_used out of range' end,
           case when regexp_full_match(gas_price, '[0-9]+') and try_cast(gas_price as bigint) is null then 'gas_price out of range' end,
           case when regexp_full_match(time_stamp, '[0-9]+') and try_cast(time_stamp as bigint) is null then 'time_stamp out of range' end,
           case when regexp_full_match(block_number, '[0-9]+') and try_cast(block_number as bigint) is null then 'block_number out of range' end), '') as reject_reason
  from e
)
select seq, position, hash, lower(wallet_address) as wallet_address,
       case when reject_reason is null then coalesce(lower(from_address), '') end as from_address,
       case when reject_reason is null then coalesce(lower(to_address), '') end as to_address,
       case when reject_reason is null then coalesce(value, '0') end as value_raw,
       case when reject_reason is null and regexp_full_match(coalesce(value, '0'), '[0-9]+')
                 and length(ltrim(coalesce(value, '0'), '0')) - 18 <= 19
            then cast(round(cast(case when length(coalesce(value, '0')) > 18
                                      then substr(coalesce(value, '0'), 1, length(coalesce(value, '0')) - 18)
                                      else '0' end || '.' ||
                                 right(repeat('0', 18) || coalesce(value, '0'), 18) || '0' as decimal(38, 20)), 18)
                      as decimal(38, 18)) end as value_eth,
       case when reject_reason is null then coalesce(cast(gas_used as bigint), 0) end as gas_used,
       case when reject_reason is null then coalesce(cast(gas_price as bigint), 0) end as gas_price,
       case when reject_reason is null
            then timestamp '1970-01-01 00:00:00' + to_seconds(coalesce(cast(time_stamp as bigint), 0)) end as "timestamp",
       case when reject_reason is null then coalesce(cast(block_number as bigint), 0) end as block_number,
       case when reject_reason is null then coalesce(is_error = '1', false) end as is_error,
       case when reject_reason is null then 'ETH' end as token_name,
       case when reject_reason is null then 'ETH' end as token_symbol,
       landed_at as fetched_at, reject_reason
from c
