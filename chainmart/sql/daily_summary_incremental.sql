with cut as (select max(mark_time) as c from sync_marks where mark_id = 'transactions'),
first_rows as (select * from dw_transactions where (select c from cut) is null or loaded_at <= (select c from cut)),
stg1 as (select id as transaction_id, hash as transaction_hash, lower(wallet_address) as wallet_address,
         lower(from_address) as from_address, lower(to_address) as to_address, value_eth, gas_used, gas_price,
         block_number, is_error, "timestamp" as transaction_timestamp, loaded_at
  from (select *, row_number() over (partition by hash
                                     order by coalesce(loaded_at, timestamp '1970-01-01 00:00:00') desc, id desc) as rn
        from first_rows) t
  where rn = 1),
stg2 as (select id as transaction_id, hash as transaction_hash, lower(wallet_address) as wallet_address,
         lower(from_address) as from_address, lower(to_address) as to_address, value_eth, gas_used, gas_price,
         block_number, is_error, "timestamp" as transaction_timestamp, loaded_at
  from (select *, row_number() over (partition by hash
                                     order by coalesce(loaded_at, timestamp '1970-01-01 00:00:00') desc, id desc) as rn
        from dw_transactions) t
  where rn = 1),
run1 as (select cast(transaction_timestamp as date) as transaction_date, count(*) as transaction_count,
         count(distinct wallet_address) as unique_wallets, count(distinct from_address) as unique_senders,
         count(distinct to_address) as unique_receivers, sum(value_eth) as total_volume_eth,
         cast(sum(value_eth) as double) / count(value_eth) as avg_transaction_value_eth,
         count(*) filter (where is_error) as failed_transactions,
         count(*) - count(*) filter (where is_error) as successful_transactions,
         cast(round(cast(count(*) filter (where is_error) as decimal(38, 10)) * 100 / count(*), 2) as decimal(5, 2))
           as failure_rate_pct,
         sum(gas_used) as total_gas_used, avg(gas_used) as avg_gas_used, timestamp '2024-04-28 00:00:00' as dbt_updated_at
  from stg1 where transaction_timestamp is not null
  group by 1),
fresh as (select cast(transaction_timestamp as date) as transaction_date, count(*) as transaction_count,
         count(distinct wallet_address) as unique_wallets, count(distinct from_address) as unique_senders,
         count(distinct to_address) as unique_receivers, sum(value_eth) as total_volume_eth,
         cast(sum(value_eth) as double) / count(value_eth) as avg_transaction_value_eth,
         count(*) filter (where is_error) as failed_transactions,
         count(*) - count(*) filter (where is_error) as successful_transactions,
         cast(round(cast(count(*) filter (where is_error) as decimal(38, 10)) * 100 / count(*), 2) as decimal(5, 2))
           as failure_rate_pct,
         sum(gas_used) as total_gas_used, avg(gas_used) as avg_gas_used, timestamp '2024-05-03 00:00:00' as dbt_updated_at
  from stg2 where transaction_timestamp is not null
  group by 1),
d as (select max(transaction_date) as d from run1),
stored as (
  select * from run1 where transaction_date < (select d from d)
  union all
  select * from fresh where (select d from d) is null or transaction_date >= (select d from d)
)
select * from stored
