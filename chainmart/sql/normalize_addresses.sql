select request_id, address,
       case when starts_with(n, '0x') and length(n) = 42 then n end as normalized
from (select request_id, address,
             lower(regexp_replace(address, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) as n
      from wallet_requests) r
