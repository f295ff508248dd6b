select (select count(*) from dw_wallets) as wallet_count,
       (select count(*) from dw_transactions) as tx_count,
       (select cast(coalesce(round(sum(value_eth), 4), 0) as decimal(38, 4)) from dw_transactions) as total_volume,
       (select cast(coalesce(round(sum(value_eth) / count(value_eth), 6), 0) as decimal(38, 6)) from dw_transactions)
         as avg_value,
       (select count(distinct wallet_address) from dw_transactions) as unique_wallets
