select 'wallets' as table_name, count(*) as row_count from raw_wallets
union all
select 'transactions', count(*) from raw_transactions
