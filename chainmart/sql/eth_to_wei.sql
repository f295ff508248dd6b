select id, value_eth,
       cast(cast(replace(cast(value_eth as varchar), '.', '') as hugeint) as decimal(38, 0)) as value_wei
from dw_transactions
