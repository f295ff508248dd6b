with stg as (
  select id as transaction_id, hash as transaction_hash, lower(wallet_address) as wallet_address,
         lower(from_address) as from_address, lower(to_address) as to_address, value_eth, gas_used, gas_price,
         block_number, is_error, "timestamp" as transaction_timestamp, loaded_at
  from (select *, row_number() over (partition by hash
                                     order by coalesce(loaded_at, timestamp '1970-01-01 00:00:00') desc, id desc) as rn
        from dw_transactions) t
  where rn = 1
), parties as (
  select distinct p.party, s.transaction_hash, s.block_number, s.from_address, s.to_address, s.value_eth,
         s.transaction_timestamp
  from stg s, (select unnest([s.from_address, s.to_address]) as party) p
  where s.block_number between 0 and 99999999 and p.party is not null
), ranked as (
  select *, row_number() over (partition by party
                               order by block_number desc nulls last, transaction_hash asc nulls last) as rn
  from parties
)
select w.id as wallet_id, lower(w.address) as wallet_address, cast(r.rn as integer) as rank, r.transaction_hash,
       r.block_number, r.from_address, r.to_address, r.value_eth, r.transaction_timestamp
from dw_wallets w join ranked r on r.party = lower(w.address)
where r.rn <= 100
