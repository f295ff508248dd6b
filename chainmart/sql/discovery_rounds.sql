with stg as (
  select id as transaction_id, hash as transaction_hash, lower(wallet_address) as wallet_address,
         lower(from_address) as from_address, lower(to_address) as to_address, value_eth, gas_used, gas_price,
         block_number, is_error, "timestamp" as transaction_timestamp, loaded_at
  from (select *, row_number() over (partition by hash
                                     order by coalesce(loaded_at, timestamp '1970-01-01 00:00:00') desc, id desc) as rn
        from dw_transactions) t
  where rn = 1
), edges as (
  select distinct src, dst from (
    select from_address as src, to_address as dst from stg
    union all
    select to_address, from_address from stg) e
  where src is not null and dst is not null and length(dst) = 42 and src <> dst
), seed as (
  select distinct lower(address) as address from dw_wallets
)
select address, cast(min(depth) as integer) as round from (
  with recursive reach(address, depth) as (
    select address, 0 from seed
    union
    select e.dst, r.depth + 1 from reach r join edges e on e.src = r.address where r.depth < 5
  )
  select * from reach
) x
group by address
