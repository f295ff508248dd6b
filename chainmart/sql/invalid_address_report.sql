with v as (
  select 'dw_wallets' as table_name, 'address' as column_name, address as a from dw_wallets
  union all select 'dw_transactions', 'wallet_address', wallet_address from dw_transactions
  union all select 'dw_transactions', 'from_address', from_address from dw_transactions
  union all select 'dw_transactions', 'to_address', to_address from dw_transactions
  union all select 'wallet_requests', 'address', address from wallet_requests
), n as (
  select *, lower(regexp_replace(a, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) as norm from v
)
select table_name, column_name, count(*) as total_rows,
       count(*) filter (where a is null) as null_values,
       count(*) filter (where a is not null
                        and not (length(a) = 42 and regexp_full_match(a, '0x[a-fA-F0-9]{40}'))) as fail_hex,
       count(*) filter (where a is not null and not (starts_with(lower(a), '0x') and length(a) = 42)) as fail_prefix,
       count(*) filter (where a is not null and not (starts_with(norm, '0x') and length(norm) = 42))
         as fail_normalize
from n
group by table_name, column_name
