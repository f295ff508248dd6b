with stg as (
  select id as transaction_id, hash as transaction_hash, lower(wallet_address) as wallet_address,
         lower(from_address) as from_address, lower(to_address) as to_address, value_eth, gas_used, gas_price,
         block_number, is_error, "timestamp" as transaction_timestamp, loaded_at
  from (select *, row_number() over (partition by hash
                                     order by coalesce(loaded_at, timestamp '1970-01-01 00:00:00') desc, id desc) as rn
        from dw_transactions) t
  where rn = 1
)
select wallet_address, count(*) as tx_count,
       sum(case when from_address = wallet_address then value_eth else 0 end) as sent_eth,
       sum(case when to_address = wallet_address then value_eth else 0 end) as received_eth,
       sum(value_eth) as volume_eth, min(transaction_timestamp) as first_at, max(transaction_timestamp) as last_at
from stg where wallet_address is not null
group by wallet_address
