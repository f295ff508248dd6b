select cast(row_number() over (order by total_volume desc nulls first, wallet_address asc nulls first) as integer)
         as rank, wallet_address, tx_count, total_volume
from (select wallet_address, count(*) as tx_count, sum(value_eth) as total_volume
      from dw_transactions group by wallet_address) g
order by total_volume desc nulls first, wallet_address asc nulls first
limit 10
