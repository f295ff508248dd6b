select id, address,
       case when length(address) = 42 and regexp_full_match(address, '0x[a-fA-F0-9]{40}') then address end as validated
from dw_wallets
