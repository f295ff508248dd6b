select (select count(*) from dw_wallets) as total_wallets,
       (select count(*) from dw_transactions) as total_transactions,
       (select coalesce(sum(value_eth), 0) from dw_transactions) as total_volume_eth,
       (select coalesce(cast(sum(value_eth) as double) / count(value_eth), 0) from dw_transactions) as avg_transaction_eth
