select id, md5(coalesce(hash, '_dbt_utils_surrogate_key_null_') || '-' ||
               coalesce(wallet_address, '_dbt_utils_surrogate_key_null_')) as surrogate_key
from dw_transactions
