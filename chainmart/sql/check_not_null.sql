select table_name, column_name, null_rows, null_rows = 0 as passed from (
  select 'wallets' as table_name, 'id' as column_name, count(*) filter (where id is null) as null_rows from dw_wallets
  union all select 'wallets', 'address', count(*) filter (where address is null) from dw_wallets
  union all select 'wallets', 'transaction_count', count(*) filter (where transaction_count is null) from dw_wallets
  union all select 'wallets', 'loaded_at', count(*) filter (where loaded_at is null) from dw_wallets
  union all select 'transactions', 'id', count(*) filter (where id is null) from dw_transactions
  union all select 'transactions', 'hash', count(*) filter (where hash is null) from dw_transactions
  union all select 'transactions', 'loaded_at', count(*) filter (where loaded_at is null) from dw_transactions
) c
