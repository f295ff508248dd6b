with stg as (
  select id as transaction_id, hash as transaction_hash, lower(wallet_address) as wallet_address,
         lower(from_address) as from_address, lower(to_address) as to_address, value_eth, gas_used, gas_price,
         block_number, is_error, "timestamp" as transaction_timestamp, loaded_at
  from (select *, row_number() over (partition by hash
                                     order by coalesce(loaded_at, timestamp '1970-01-01 00:00:00') desc, id desc) as rn
        from dw_transactions) t
  where rn = 1
), s as (select distinct transaction_timestamp as t from stg where transaction_timestamp is not null),
days as (
  select cast(d as date) as bucket_date
  from (select min(t) as lo, max(t) as hi from s) b,
       generate_series(cast(b.lo as date), cast(b.hi as date), interval 1 day) g(d)
), ends as (select bucket_date, cast(bucket_date + 1 as timestamp) as e from days),
gaps as (select t, lag(t) over (order by t) as prev from s),
per_day as (
  select n.bucket_date,
         max(epoch_us(g.t) - epoch_us(g.prev)) / 1e6 as inner_gap
  from ends n join gaps g on g.t > n.e - interval 1 day and g.t <= n.e and g.prev is not null
  group by n.bucket_date
), last_le as (
  select n.bucket_date, n.e, (select max(t) from s where t <= n.e) as last_t from ends n
), v as (
  select bucket_date,
         cast((epoch_us(least(e, timestamp '2024-05-03 00:00:00')) - epoch_us(last_t)) / 1e6 as double)
           as delay_seconds
  from last_le
)
select bucket_date, delay_seconds, 
       case when n >= 7 then a end as training_avg, case when n >= 7 then sd end as training_stddev,
       case when n >= 7 and sd <> 0 then (delay_seconds - a) / sd end as z_score,
       case when n < 7 then false when sd = 0 then coalesce(delay_seconds <> a, false)
            else coalesce(abs((delay_seconds - a) / sd) > 3, false) end as is_anomalous
from (select *, count(delay_seconds) over w as n, avg(delay_seconds) over w as a, stddev_samp(delay_seconds) over w as sd
      from v window w as (order by bucket_date rows between 14 preceding and 1 preceding)) x
