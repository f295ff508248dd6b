select w.address, w.transaction_count, count(t.id) as actual_tx_count,
       coalesce(sum(case when t.from_address = w.address then t.value_eth else 0 end), 0) as total_sent_eth,
       coalesce(sum(case when t.to_address = w.address then t.value_eth else 0 end), 0) as total_received_eth
from (select distinct address, transaction_count from dw_wallets) w
left join dw_transactions t on t.wallet_address = w.address
group by w.address, w.transaction_count
