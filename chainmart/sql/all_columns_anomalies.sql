with stg as (
  select id as transaction_id, hash as transaction_hash, lower(wallet_address) as wallet_address,
         lower(from_address) as from_address, lower(to_address) as to_address, value_eth, gas_used, gas_price,
         block_number, is_error, "timestamp" as transaction_timestamp, loaded_at
  from (select *, row_number() over (partition by hash
                                     order by coalesce(loaded_at, timestamp '1970-01-01 00:00:00') desc, id desc) as rn
        from dw_transactions) t
  where rn = 1
), g as (
  select cast(transaction_timestamp as date) as bucket_date,
         count(*) as rows,
         count(*) filter (where transaction_hash is null) as n_transaction_hash,
         count(*) filter (where wallet_address is null) as n_wallet_address,
         count(*) filter (where from_address is null) as n_from_address,
         count(*) filter (where to_address is null) as n_to_address,
         count(*) filter (where transaction_id is null) as n_transaction_id,
         count(*) filter (where value_eth is null) as n_value_eth,
         count(*) filter (where gas_used is null) as n_gas_used,
         count(*) filter (where gas_price is null) as n_gas_price,
         count(*) filter (where block_number is null) as n_block_number,
         count(*) filter (where is_error is null) as n_is_error,
         count(*) filter (where transaction_timestamp is null) as n_transaction_timestamp,
         count(*) filter (where loaded_at is null) as n_loaded_at,
         min(length(transaction_hash)) as minl_transaction_hash,
         max(length(transaction_hash)) as maxl_transaction_hash,
         avg(length(transaction_hash)) as avgl_transaction_hash,
         count(*) filter (where transaction_hash = '') as e_transaction_hash,
         min(length(wallet_address)) as minl_wallet_address,
         max(length(wallet_address)) as maxl_wallet_address,
         avg(length(wallet_address)) as avgl_wallet_address,
         count(*) filter (where wallet_address = '') as e_wallet_address,
         min(length(from_address)) as minl_from_address,
         max(length(from_address)) as maxl_from_address,
         avg(length(from_address)) as avgl_from_address,
         count(*) filter (where from_address = '') as e_from_address,
         min(length(to_address)) as minl_to_address,
         max(length(to_address)) as maxl_to_address,
         avg(length(to_address)) as avgl_to_address,
         count(*) filter (where to_address = '') as e_to_address,
         min(cast(transaction_id as double)) as mn_transaction_id,
         max(cast(transaction_id as double)) as mx_transaction_id,
         avg(cast(transaction_id as double)) as av_transaction_id,
         count(*) filter (where transaction_id = 0) as z_transaction_id,
         stddev_samp(cast(transaction_id as double)) as sd_transaction_id,
         var_samp(cast(transaction_id as double)) as var_transaction_id,
         min(cast(value_eth as double)) as mn_value_eth,
         max(cast(value_eth as double)) as mx_value_eth,
         avg(cast(value_eth as double)) as av_value_eth,
         count(*) filter (where value_eth = 0) as z_value_eth,
         stddev_samp(cast(value_eth as double)) as sd_value_eth,
         var_samp(cast(value_eth as double)) as var_value_eth,
         min(cast(gas_used as double)) as mn_gas_used,
         max(cast(gas_used as double)) as mx_gas_used,
         avg(cast(gas_used as double)) as av_gas_used,
         count(*) filter (where gas_used = 0) as z_gas_used,
         stddev_samp(cast(gas_used as double)) as sd_gas_used,
         var_samp(cast(gas_used as double)) as var_gas_used,
         min(cast(gas_price as double)) as mn_gas_price,
         max(cast(gas_price as double)) as mx_gas_price,
         avg(cast(gas_price as double)) as av_gas_price,
         count(*) filter (where gas_price = 0) as z_gas_price,
         stddev_samp(cast(gas_price as double)) as sd_gas_price,
         var_samp(cast(gas_price as double)) as var_gas_price,
         min(cast(block_number as double)) as mn_block_number,
         max(cast(block_number as double)) as mx_block_number,
         avg(cast(block_number as double)) as av_block_number,
         count(*) filter (where block_number = 0) as z_block_number,
         stddev_samp(cast(block_number as double)) as sd_block_number,
         var_samp(cast(block_number as double)) as var_block_number,
         count(*) filter (where is_error) as t_is_error,
         count(*) filter (where not is_error) as f_is_error
  from stg where transaction_timestamp is not null
  group by 1
), pts as (
  select bucket_date, 'transaction_hash' as column_name, 'null_count' as metric_name, cast(n_transaction_hash as double) as metric_value from g
  union all
  select bucket_date, 'transaction_hash' as column_name, 'null_percent' as metric_name, cast(n_transaction_hash * 100.0 / rows as double) as metric_value from g
  union all
  select bucket_date, 'wallet_address' as column_name, 'null_count' as metric_name, cast(n_wallet_address as double) as metric_value from g
  union all
  select bucket_date, 'wallet_address' as column_name, 'null_percent' as metric_name, cast(n_wallet_address * 100.0 / rows as double) as metric_value from g
  union all
  select bucket_date, 'from_address' as column_name, 'null_count' as metric_name, cast(n_from_address as double) as metric_value from g
  union all
  select bucket_date, 'from_address' as column_name, 'null_percent' as metric_name, cast(n_from_address * 100.0 / rows as double) as metric_value from g
  union all
  select bucket_date, 'to_address' as column_name, 'null_count' as metric_name, cast(n_to_address as double) as metric_value from g
  union all
  select bucket_date, 'to_address' as column_name, 'null_percent' as metric_name, cast(n_to_address * 100.0 / rows as double) as metric_value from g
  union all
  select bucket_date, 'transaction_id' as column_name, 'null_count' as metric_name, cast(n_transaction_id as double) as metric_value from g
  union all
  select bucket_date, 'transaction_id' as column_name, 'null_percent' as metric_name, cast(n_transaction_id * 100.0 / rows as double) as metric_value from g
  union all
  select bucket_date, 'value_eth' as column_name, 'null_count' as metric_name, cast(n_value_eth as double) as metric_value from g
  union all
  select bucket_date, 'value_eth' as column_name, 'null_percent' as metric_name, cast(n_value_eth * 100.0 / rows as double) as metric_value from g
  union all
  select bucket_date, 'gas_used' as column_name, 'null_count' as metric_name, cast(n_gas_used as double) as metric_value from g
  union all
  select bucket_date, 'gas_used' as column_name, 'null_percent' as metric_name, cast(n_gas_used * 100.0 / rows as double) as metric_value from g
  union all
  select bucket_date, 'gas_price' as column_name, 'null_count' as metric_name, cast(n_gas_price as double) as metric_value from g
  union all
  select bucket_date, 'gas_price' as column_name, 'null_percent' as metric_name, cast(n_gas_price * 100.0 / rows as double) as metric_value from g
  union all
  select bucket_date, 'block_number' as column_name, 'null_count' as metric_name, cast(n_block_number as double) as metric_value from g
  union all
  select bucket_date, 'block_number' as column_name, 'null_percent' as metric_name, cast(n_block_number * 100.0 / rows as double) as metric_value from g
  union all
  select bucket_date, 'is_error' as column_name, 'null_count' as metric_name, cast(n_is_error as double) as metric_value from g
  union all
  select bucket_date, 'is_error' as column_name, 'null_percent' as metric_name, cast(n_is_error * 100.0 / rows as double) as metric_value from g
  union all
  select bucket_date, 'transaction_timestamp' as column_name, 'null_count' as metric_name, cast(n_transaction_timestamp as double) as metric_value from g
  union all
  select bucket_date, 'transaction_timestamp' as column_name, 'null_percent' as metric_name, cast(n_transaction_timestamp * 100.0 / rows as double) as metric_value from g
  union all
  select bucket_date, 'loaded_at' as column_name, 'null_count' as metric_name, cast(n_loaded_at as double) as metric_value from g
  union all
  select bucket_date, 'loaded_at' as column_name, 'null_percent' as metric_name, cast(n_loaded_at * 100.0 / rows as double) as metric_value from g
  union all
  select bucket_date, 'transaction_hash' as column_name, 'min_length' as metric_name, cast(minl_transaction_hash as double) as metric_value from g
  union all
  select bucket_date, 'transaction_hash' as column_name, 'max_length' as metric_name, cast(maxl_transaction_hash as double) as metric_value from g
  union all
  select bucket_date, 'transaction_hash' as column_name, 'average_length' as metric_name, cast(avgl_transaction_hash as double) as metric_value from g
  union all
  select bucket_date, 'transaction_hash' as column_name, 'missing_count' as metric_name, cast(e_transaction_hash as double) as metric_value from g
  union all
  select bucket_date, 'transaction_hash' as column_name, 'missing_percent' as metric_name, cast(e_transaction_hash * 100.0 / rows as double) as metric_value from g
  union all
  select bucket_date, 'wallet_address' as column_name, 'min_length' as metric_name, cast(minl_wallet_address as double) as metric_value from g
  union all
  select bucket_date, 'wallet_address' as column_name, 'max_length' as metric_name, cast(maxl_wallet_address as double) as metric_value from g
  union all
  select bucket_date, 'wallet_address' as column_name, 'average_length' as metric_name, cast(avgl_wallet_address as double) as metric_value from g
  union all
  select bucket_date, 'wallet_address' as column_name, 'missing_count' as metric_name, cast(e_wallet_address as double) as metric_value from g
  union all
  select bucket_date, 'wallet_address' as column_name, 'missing_percent' as metric_name, cast(e_wallet_address * 100.0 / rows as double) as metric_value from g
  union all
  select bucket_date, 'from_address' as column_name, 'min_length' as metric_name, cast(minl_from_address as double) as metric_value from g
  union all
  select bucket_date, 'from_address' as column_name, 'max_length' as metric_name, cast(maxl_from_address as double) as metric_value from g
  union all
  select bucket_date, 'from_address' as column_name, 'average_length' as metric_name, cast(avgl_from_address as double) as metric_value from g
  union all
  select bucket_date, 'from_address' as column_name, 'missing_count' as metric_name, cast(e_from_address as double) as metric_value from g
  union all
  select bucket_date, 'from_address' as column_name, 'missing_percent' as metric_name, cast(e_from_address * 100.0 / rows as double) as metric_value from g
  union all
  select bucket_date, 'to_address' as column_name, 'min_length' as metric_name, cast(minl_to_address as double) as metric_value from g
  union all
  select bucket_date, 'to_address' as column_name, 'max_length' as metric_name, cast(maxl_to_address as double) as metric_value from g
  union all
  select bucket_date, 'to_address' as column_name, 'average_length' as metric_name, cast(avgl_to_address as double) as metric_value from g
  union all
  select bucket_date, 'to_address' as column_name, 'missing_count' as metric_name, cast(e_to_address as double) as metric_value from g
  union all
  select bucket_date, 'to_address' as column_name, 'missing_percent' as metric_name, cast(e_to_address * 100.0 / rows as double) as metric_value from g
  union all
  select bucket_date, 'transaction_id' as column_name, 'min' as metric_name, cast(mn_transaction_id as double) as metric_value from g
  union all
  select bucket_date, 'transaction_id' as column_name, 'max' as metric_name, cast(mx_transaction_id as double) as metric_value from g
  union all
  select bucket_date, 'transaction_id' as column_name, 'average' as metric_name, cast(av_transaction_id as double) as metric_value from g
  union all
  select bucket_date, 'transaction_id' as column_name, 'zero_count' as metric_name, cast(z_transaction_id as double) as metric_value from g
  union all
  select bucket_date, 'transaction_id' as column_name, 'zero_percent' as metric_name, cast(z_transaction_id * 100.0 / rows as double) as metric_value from g
  union all
  select bucket_date, 'transaction_id' as column_name, 'standard_deviation' as metric_name, cast(sd_transaction_id as double) as metric_value from g
  union all
  select bucket_date, 'transaction_id' as column_name, 'variance' as metric_name, cast(var_transaction_id as double) as metric_value from g
  union all
  select bucket_date, 'value_eth' as column_name, 'min' as metric_name, cast(mn_value_eth as double) as metric_value from g
  union all
  select bucket_date, 'value_eth' as column_name, 'max' as metric_name, cast(mx_value_eth as double) as metric_value from g
  union all
  select bucket_date, 'value_eth' as column_name, 'average' as metric_name, cast(av_value_eth as double) as metric_value from g
  union all
  select bucket_date, 'value_eth' as column_name, 'zero_count' as metric_name, cast(z_value_eth as double) as metric_value from g
  union all
  select bucket_date, 'value_eth' as column_name, 'zero_percent' as metric_name, cast(z_value_eth * 100.0 / rows as double) as metric_value from g
  union all
  select bucket_date, 'value_eth' as column_name, 'standard_deviation' as metric_name, cast(sd_value_eth as double) as metric_value from g
  union all
  select bucket_date, 'value_eth' as column_name, 'variance' as metric_name, cast(var_value_eth as double) as metric_value from g
  union all
  select bucket_date, 'gas_used' as column_name, 'min' as metric_name, cast(mn_gas_used as double) as metric_value from g
  union all
  select bucket_date, 'gas_used' as column_name, 'max' as metric_name, cast(mx_gas_used as double) as metric_value from g
  union all
  select bucket_date, 'gas_used' as column_name, 'average' as metric_name, cast(av_gas_used as double) as metric_value from g
  union all
  select bucket_date, 'gas_used' as column_name, 'zero_count' as metric_name, cast(z_gas_used as double) as metric_value from g
  union all
  select bucket_date, 'gas_used' as column_name, 'zero_percent' as metric_name, cast(z_gas_used * 100.0 / rows as double) as metric_value from g
  union all
  select bucket_date, 'gas_used' as column_name, 'standard_deviation' as metric_name, cast(sd_gas_used as double) as metric_value from g
  union all
  select bucket_date, 'gas_used' as column_name, 'variance' as metric_name, cast(var_gas_used as double) as metric_value from g
  union all
  select bucket_date, 'gas_price' as column_name, 'min' as metric_name, cast(mn_gas_price as double) as metric_value from g
  union all
  select bucket_date, 'gas_price' as column_name, 'max' as metric_name, cast(mx_gas_price as double) as metric_value from g
  union all
  select bucket_date, 'gas_price' as column_name, 'average' as metric_name, cast(av_gas_price as double) as metric_value from g
  union all
  select bucket_date, 'gas_price' as column_name, 'zero_count' as metric_name, cast(z_gas_price as double) as metric_value from g
  union all
  select bucket_date, 'gas_price' as column_name, 'zero_percent' as metric_name, cast(z_gas_price * 100.0 / rows as double) as metric_value from g
  union all
  select bucket_date, 'gas_price' as column_name, 'standard_deviation' as metric_name, cast(sd_gas_price as double) as metric_value from g
  union all
  select bucket_date, 'gas_price' as column_name, 'variance' as metric_name, cast(var_gas_price as double) as metric_value from g
  union all
  select bucket_date, 'block_number' as column_name, 'min' as metric_name, cast(mn_block_number as double) as metric_value from g
  union all
  select bucket_date, 'block_number' as column_name, 'max' as metric_name, cast(mx_block_number as double) as metric_value from g
  union all
  select bucket_date, 'block_number' as column_name, 'average' as metric_name, cast(av_block_number as double) as metric_value from g
  union all
  select bucket_date, 'block_number' as column_name, 'zero_count' as metric_name, cast(z_block_number as double) as metric_value from g
  union all
  select bucket_date, 'block_number' as column_name, 'zero_percent' as metric_name, cast(z_block_number * 100.0 / rows as double) as metric_value from g
  union all
  select bucket_date, 'block_number' as column_name, 'standard_deviation' as metric_name, cast(sd_block_number as double) as metric_value from g
  union all
  select bucket_date, 'block_number' as column_name, 'variance' as metric_name, cast(var_block_number as double) as metric_value from g
  union all
  select bucket_date, 'is_error' as column_name, 'count_true' as metric_name, cast(t_is_error as double) as metric_value from g
  union all
  select bucket_date, 'is_error' as column_name, 'count_false' as metric_name, cast(f_is_error as double) as metric_value from g
), s as (
  select *, count(metric_value) over w as n, avg(metric_value) over w as a, stddev_samp(metric_value) over w as sd
  from pts
  window w as (partition by column_name, metric_name order by bucket_date rows between 14 preceding and 1 preceding)
)
select bucket_date, column_name, metric_name, metric_value,
       case when n >= 7 and sd <> 0 then (metric_value - a) / sd end as z_score,
       case when n < 7 then false
            when sd = 0 then coalesce(metric_value <> a, false)
            else coalesce(abs((metric_value - a) / sd) > 3, false) end as is_anomalous
from s
