select wallet_id,
       coalesce(case when length(wallet_address) = 42 and regexp_full_match(wallet_address, '0x[a-fA-F0-9]{40}')
                     then wallet_address end, wallet_address) as wallet_address,
       transaction_count, added_at, last_updated, loaded_at
from (select id as wallet_id, lower(address) as wallet_address, transaction_count, added_at, last_updated, loaded_at
      from dw_wallets) s
