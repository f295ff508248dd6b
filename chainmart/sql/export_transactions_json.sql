with f as (
  select *,
         case when "timestamp" is null then null
              else strftime("timestamp", '%Y-%m-%dT%H:%M:%S')
                   || case when microsecond("timestamp") % 1000000 <> 0
                           then '.' || lpad(cast(microsecond("timestamp") % 1000000 as varchar), 6, '0') else '' end
         end as ts_text,
         case when loaded_at is null then null
              else strftime(loaded_at, '%Y-%m-%dT%H:%M:%S')
                   || case when microsecond(loaded_at) % 1000000 <> 0
                           then '.' || lpad(cast(microsecond(loaded_at) % 1000000 as varchar), 6, '0') else '' end
         end as loaded_text
  from dw_transactions
)
select id, cast(to_json({'id': cast(id as varchar), 'hash': hash, 'wallet_address': wallet_address,
                         'from_address': from_address, 'to_address': to_address,
                         'value_eth': cast(value_eth as varchar), 'gas_used': gas_used, 'gas_price': gas_price,
                         'block_number': block_number, 'is_error': is_error, 'timestamp': ts_text,
                         'loaded_at': loaded_text}) as varchar) as json
from f
