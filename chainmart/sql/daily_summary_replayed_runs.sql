with recursive runs as (
  select cast(r as timestamp) as run
  from generate_series(timestamp '2024-01-02 00:00:00', timestamp '2024-05-10 00:00:00', interval 1 day) g(r)
), seen as (
  select r.run, t.* from runs r join dw_transactions t on t.loaded_at is not null and t.loaded_at < r.run
), stg as (
  select * from (select *, row_number() over (partition by run, hash order by loaded_at desc, id desc) as rn
                 from seen) x
  where rn = 1
), daily as (
  select run, cast("timestamp" as date) as transaction_date, count(*) as transaction_count,
         count(distinct lower(wallet_address)) as unique_wallets, sum(value_eth) as total_volume_eth,
         count(*) filter (where is_error) as failed_transactions
  from stg where "timestamp" is not null
  group by run, cast("timestamp" as date)
), fresh as (
  select r.run, coalesce(list(d.transaction_date) filter (where d.transaction_date is not null), []) as days
  from runs r left join daily d on d.run = r.run group by r.run
), stored as (
  select run, days, cast(null as date) as newest from fresh where run = timestamp '2024-01-02 00:00:00'
  union all
  select f.run, list_concat(list_filter(s.days, lambda x: x < list_max(s.days)),
                            list_filter(f.days, lambda x: x >= coalesce(list_max(s.days), x))), list_max(s.days)
  from stored s join fresh f on f.run = s.run + interval 1 day
), writes as (
  select daily.*, row_number() over (partition by transaction_date order by daily.run desc) as k
  from daily join stored b on b.run = daily.run
  where b.newest is null or daily.transaction_date >= b.newest
)
select transaction_date, transaction_count, unique_wallets, total_volume_eth, failed_transactions,
       run as written_at
from writes
where k = 1 and list_contains((select days from stored order by run desc limit 1), transaction_date)
