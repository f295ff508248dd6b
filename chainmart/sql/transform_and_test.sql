with stg as (
  select * from (select *, row_number() over (partition by hash
                                              order by coalesce(loaded_at, timestamp '1970-01-01 00:00:00') desc,
                                                       id desc) as rn
                 from dw_transactions) t
  where rn = 1
), n as (
  select (select count(*) from dw_wallets) as wallets, (select count(*) from stg) as stg_rows,
         (select count(distinct cast("timestamp" as date)) from stg) as days
)
select 'stg_wallets' as model_name, wallets as row_count from n
union all select 'stg_transactions', stg_rows from n
union all select 'ods_wallets', wallets from n
union all select 'ods_transactions', stg_rows from n
union all select 'int_wallet_transactions', wallets from n
union all select 'int_daily_transactions', days from n
union all select 'fct_wallet_activity', wallets from n
union all select 'dim_wallets', wallets from n
union all select 'daily_transaction_summary', days from n
union all select 'transactions_append', stg_rows from n
