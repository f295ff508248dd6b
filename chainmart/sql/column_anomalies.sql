with stg as (
  select id as transaction_id, hash as transaction_hash, lower(wallet_address) as wallet_address,
         lower(from_address) as from_address, lower(to_address) as to_address, value_eth, gas_used, gas_price,
         block_number, is_error, "timestamp" as transaction_timestamp, loaded_at
  from (select *, row_number() over (partition by hash
                                     order by coalesce(loaded_at, timestamp '1970-01-01 00:00:00') desc, id desc) as rn
        from dw_transactions) t
  where rn = 1
), pts as (
  select cast(transaction_timestamp as date) as bucket_date, 'average' as metric_name,
         avg(cast(value_eth as double)) as metric_value
  from stg where transaction_timestamp is not null group by 1
  union all
  select cast(transaction_timestamp as date), 'null_count', cast(count(*) filter (where value_eth is null) as double)
  from stg where transaction_timestamp is not null group by 1
), s as (
  select *, count(metric_value) over w as n, avg(metric_value) over w as a, stddev_samp(metric_value) over w as sd
  from pts
  window w as (partition by metric_name order by bucket_date rows between 14 preceding and 1 preceding)
)
select bucket_date, metric_name, metric_value,
       case when n >= 7 and sd <> 0 then (metric_value - a) / sd end as z_score,
       case when n < 7 then false
            when sd = 0 then coalesce(metric_value <> a, false)
            else coalesce(abs((metric_value - a) / sd) > 3, false) end as is_anomalous
from s
