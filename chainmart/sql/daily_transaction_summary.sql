with stg as (
  select id as transaction_id, hash as transaction_hash, lower(wallet_address) as wallet_address,
         lower(from_address) as from_address, lower(to_address) as to_address, value_eth, gas_used, gas_price,
         block_number, is_error, "timestamp" as transaction_timestamp, loaded_at
  from (select *, row_number() over (partition by hash
                                     order by coalesce(loaded_at, timestamp '1970-01-01 00:00:00') desc, id desc) as rn
        from dw_transactions) t
  where rn = 1
), d as (
  select cast(transaction_timestamp as date) as transaction_date, count(*) as transaction_count,
         count(distinct wallet_address) as unique_wallets, count(distinct from_address) as unique_senders,
         count(distinct to_address) as unique_receivers, sum(value_eth) as total_volume_eth,
         cast(sum(value_eth) as double) / count(value_eth) as avg_transaction_value_eth,
         count(*) filter (where is_error) as failed_transactions,
         sum(gas_used) as total_gas_used, avg(gas_used) as avg_gas_used
  from stg where transaction_timestamp is not null
  group by 1
)
select transaction_date, transaction_count, unique_wallets, unique_senders, unique_receivers, total_volume_eth,
       avg_transaction_value_eth, failed_transactions, transaction_count - failed_transactions as successful_transactions,
       cast(round(cast(failed_transactions as decimal(38, 10)) * 100 / transaction_count, 2) as decimal(5, 2))
         as failure_rate_pct,
       total_gas_used, avg_gas_used, timestamp '2024-05-03 00:00:00' as dbt_updated_at
from d
