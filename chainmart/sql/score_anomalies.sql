with pts as (
  select * from (
    select *, row_number() over (partition by table_name, column_name, metric_name, dimension, dimension_value,
                                              bucket_end
                                 order by updated_at desc, metric_id desc) as rn
    from monitor_history) h
  where rn = 1
), s as (
  select *, count(metric_value) over w as n, avg(metric_value) over w as a, stddev_samp(metric_value) over w as sd
  from pts
  window w as (partition by table_name, column_name, metric_name, dimension, dimension_value
               order by bucket_end rows between 14 preceding and 1 preceding)
)
select table_name, column_name, metric_name, dimension, dimension_value, bucket_end, metric_value,
       case when n >= 7 then a end as training_avg,
       case when n >= 7 then sd end as training_stddev,
       case when n >= 7 and sd <> 0 then (metric_value - a) / sd end as z_score,
       case when n < 7 then false
            when sd = 0 then metric_value <> a
            else abs((metric_value - a) / sd) > 3 end as is_anomalous
from s
