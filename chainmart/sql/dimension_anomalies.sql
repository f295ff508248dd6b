with stg as (
  select id as transaction_id, hash as transaction_hash, lower(wallet_address) as wallet_address,
         lower(from_address) as from_address, lower(to_address) as to_address, value_eth, gas_used, gas_price,
         block_number, is_error, "timestamp" as transaction_timestamp, loaded_at
  from (select *, row_number() over (partition by hash
                                     order by coalesce(loaded_at, timestamp '1970-01-01 00:00:00') desc, id desc) as rn
        from dw_transactions) t
  where rn = 1
), w as (select lower(address) as wallet_address from dw_wallets),
fct as (
  select w.wallet_address, count(s.transaction_id) > 0 as is_active
  from (select row_number() over () as k, wallet_address from w) w
  left join stg s on s.wallet_address = w.wallet_address
  group by w.k, w.wallet_address
), hist as (
  select * from (
    select *, row_number() over (partition by dimension_value, bucket_end order by updated_at desc, metric_id desc) as rn
    from monitor_history
    where table_name = 'fct_wallet_activity' and metric_name = 'dimension' and dimension = 'is_active'
      and dimension_value is not null) x
  where rn = 1 and bucket_end <> timestamp '2024-05-03 00:00:00'
), pts as (
  select bucket_end, dimension_value, metric_value from hist
  union all
  select timestamp '2024-05-03 00:00:00', cast(is_active as varchar), cast(count(*) as double) from fct group by 2
), runs as (select distinct bucket_end from pts), vals as (select distinct dimension_value from pts),
filled as (
  select r.bucket_end, v.dimension_value, coalesce(p.metric_value, 0.0) as metric_value
  from runs r cross join vals v
  left join pts p on p.bucket_end = r.bucket_end and p.dimension_value = v.dimension_value
), s as (
  select *, count(metric_value) over w as n, avg(metric_value) over w as a, stddev_samp(metric_value) over w as sd
  from filled window w as (partition by dimension_value order by bucket_end rows between 14 preceding and 1 preceding)
)
select dimension_value, metric_value,
       case when n >= 7 then a end as training_avg, case when n >= 7 then sd end as training_stddev,
       case when n >= 7 and sd <> 0 then (metric_value - a) / sd end as z_score,
       case when n < 7 then false when sd = 0 then coalesce(metric_value <> a, false)
            else coalesce(abs((metric_value - a) / sd) > 3, false) end as is_anomalous
from s where bucket_end = timestamp '2024-05-03 00:00:00'
