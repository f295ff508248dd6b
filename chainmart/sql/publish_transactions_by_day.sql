select *, cast("timestamp" as date) as transaction_date from dw_transactions
