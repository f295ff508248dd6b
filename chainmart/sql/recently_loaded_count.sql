select count(*) as recent_count
from dw_transactions
where loaded_at > timestamp '2024-04-29 12:00:00' - interval 5 minute
