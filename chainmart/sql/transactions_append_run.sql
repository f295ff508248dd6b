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
m as (select coalesce(max(transaction_id), 0) as m from stg1)
select *, timestamp '2024-04-28 00:00:00' as dbt_updated_at from stg1
union all
select *, timestamp '2024-05-03 00:00:00' from stg2 where transaction_id > (select m from m)
