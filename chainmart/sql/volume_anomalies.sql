with h as (
  select * from (
    select *, row_number() over (partition by bucket_end order by updated_at desc, metric_id desc) as rn
    from monitor_history where table_name = 'stg_wallets' and metric_name = 'row_count') x
  where rn = 1 and bucket_end <> timestamp '2024-05-03 00:00:00'
), pts as (
  select bucket_end, metric_value from h
  union all
  select timestamp '2024-05-03 00:00:00', cast(count(*) as double) from dw_wallets
), s as (
  select *, count(metric_value) over w as n, avg(metric_value) over w as a, stddev_samp(metric_value) over w as sd
  from pts window w as (order by bucket_end rows between 14 preceding and 1 preceding)
)
select bucket_end, metric_value,
       case when n >= 7 then a end as training_avg, case when n >= 7 then sd end as training_stddev,
       case when n >= 7 and sd <> 0 then (metric_value - a) / sd end as z_score,
       case when n < 7 then false when sd = 0 then coalesce(metric_value <> a, false)
            else coalesce(abs((metric_value - a) / sd) > 3, false) end as is_anomalous
from s where bucket_end = timestamp '2024-05-03 00:00:00'
