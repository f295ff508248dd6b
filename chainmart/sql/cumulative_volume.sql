with stg as (
  select id as transaction_id, hash as transaction_hash, lower(wallet_address) as wallet_address,
         lower(from_address) as from_address, lower(to_address) as to_address, value_eth, gas_used, gas_price,
         block_number, is_error, "timestamp" as transaction_timestamp, loaded_at
  from (select *, row_number() over (partition by hash
                                     order by coalesce(loaded_at, timestamp '1970-01-01 00:00:00') desc, id desc) as rn
        from dw_transactions) t
  where rn = 1
)
select transaction_id, wallet_address, cast(greatest(coalesce(value_eth, 0), 0) as decimal(38, 18)) as value_eth_sanitized,
       cast(sum(greatest(coalesce(value_eth, 0), 0)) over (w rows between unbounded preceding and current row)
            as decimal(38, 18)) as cumulative_volume_eth
from stg
window w as (partition by wallet_address order by transaction_timestamp asc nulls last, transaction_id asc)
