select request_id, address, lower(address) as normalized,
       coalesce(starts_with(lower(address), '0x') and length(address) = 42, false) as is_valid
from wallet_requests
