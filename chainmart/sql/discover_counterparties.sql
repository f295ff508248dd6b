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
)
select distinct a as address
from (select lower(from_address) as a from e union all select lower(to_address) from e) x
where a is not null and length(a) = 42
