with stg as (
  select id as transaction_id, hash as transaction_hash, lower(wallet_address) as wallet_address,
         lower(from_address) as from_address, lower(to_address) as to_address, value_eth, gas_used, gas_price,
         block_number, is_error, "timestamp" as transaction_timestamp, loaded_at
  from (select *, row_number() over (partition by hash
                                     order by coalesce(loaded_at, timestamp '1970-01-01 00:00:00') desc, id desc) as rn
        from dw_transactions) t
  where rn = 1
), d as (
  select wallet_address, cast(transaction_timestamp as date) as activity_date, count(*) as tx_count,
         sum(case when from_address = wallet_address then value_eth else 0 end) as sent_eth,
         sum(case when to_address = wallet_address then value_eth else 0 end) as received_eth
  from stg where transaction_timestamp is not null
  group by 1, 2
)
select wallet_address, activity_date, tx_count, cast(received_eth - sent_eth as decimal(38, 18)) as net_flow_eth,
       cast(sum(received_eth - sent_eth) over (partition by wallet_address order by activity_date
                                               rows between unbounded preceding and current row) as decimal(38, 18))
         as net_balance_eth
from d
