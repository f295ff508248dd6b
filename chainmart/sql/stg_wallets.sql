select id as wallet_id, lower(address) as wallet_address, transaction_count, added_at, last_updated, loaded_at
from dw_wallets
