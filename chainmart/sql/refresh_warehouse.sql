with lt as (
  select * from (with p as (
  select doc_id,
         json_extract_string(doc, '$.hash') as hash,
         json_extract_string(doc, '$.wallet_address') as wallet_address,
         json_extract_string(doc, '$.from_address') as from_address,
         json_extract_string(doc, '$.to_address') as to_address,
         try_cast(case when json_type(doc, '$.value_eth') = 'OBJECT' then json_extract_string(doc, '$.value_eth."$numberDecimal"')
            when json_type(doc, '$.value_eth') in ('DOUBLE', 'UBIGINT', 'BIGINT')
              then regexp_extract(doc, '"value_eth"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
            else json_extract_string(doc, '$.value_eth') end as decimal(38, 18)) as value_eth,
         cast(try_cast(case when json_type(doc, '$.gas_used') = 'OBJECT' then json_extract_string(doc, '$.gas_used."$numberDecimal"')
            when json_type(doc, '$.gas_used') in ('DOUBLE', 'UBIGINT', 'BIGINT')
              then regexp_extract(doc, '"gas_used"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
            else json_extract_string(doc, '$.gas_used') end as decimal(38, 0)) as bigint) as gas_used,
         cast(try_cast(case when json_type(doc, '$.gas_price') = 'OBJECT' then json_extract_string(doc, '$.gas_price."$numberDecimal"')
            when json_type(doc, '$.gas_price') in ('DOUBLE', 'UBIGINT', 'BIGINT')
              then regexp_extract(doc, '"gas_price"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
            else json_extract_string(doc, '$.gas_price') end as decimal(38, 0)) as bigint) as gas_price,
         cast(cast(json_extract_string(doc, '$.timestamp."$date"') as timestamptz) as timestamp) as "timestamp",
         cast(try_cast(case when json_type(doc, '$.block_number') = 'OBJECT' then json_extract_string(doc, '$.block_number."$numberDecimal"')
            when json_type(doc, '$.block_number') in ('DOUBLE', 'UBIGINT', 'BIGINT')
              then regexp_extract(doc, '"block_number"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
            else json_extract_string(doc, '$.block_number') end as decimal(38, 0)) as bigint) as block_number,
         try_cast(json_extract_string(doc, '$.is_error') as boolean) as is_error,
         cast(cast(json_extract_string(doc, '$.fetched_at."$date"') as timestamptz) as timestamp) as fetched_at
  from raw_transactions
), batch as (
  select * from (
    select *, row_number() over (partition by hash order by fetched_at asc nulls last, doc_id asc) as rn
    from (select doc_id, hash, wallet_address, from_address, to_address, value_eth, gas_used, gas_price, block_number,
                 coalesce(is_error, false) as is_error, "timestamp", fetched_at
          from p
          where hash is not null and hash <> '' and length(hash) <= 66
            and coalesce(length(wallet_address), 0) <= 42 and coalesce(length(from_address), 0) <= 42
            and coalesce(length(to_address), 0) <= 42) c
  ) x where rn = 1
), new as (
  select b.*, (select coalesce(max(id), 0) from dw_transactions)
              + row_number() over (order by fetched_at asc nulls last, hash asc) as id
  from batch b
  where b.hash not in (select hash from dw_transactions)
)
select t.id, t.hash, t.wallet_address, t.from_address, t.to_address, t.value_eth, t.gas_used, t.gas_price,
       t.block_number, t.is_error, t."timestamp",
       case when t.hash in (select hash from batch) then timestamp '2024-05-03 00:00:00' else t.loaded_at end
         as loaded_at
from dw_transactions t
union all
select id, hash, wallet_address, from_address, to_address, value_eth, gas_used, gas_price, block_number, is_error,
       "timestamp", timestamp '2024-05-03 00:00:00'
from new) x
), lw as (
  select * from (with s as (
  select doc_id, address,
         cast(cast(json_extract_string(doc, '$.added_at."$date"') as timestamptz) as timestamp) as added_at,
         cast(cast(json_extract_string(doc, '$.last_updated."$date"') as timestamptz) as timestamp) as last_updated,
         coalesce(try_cast(json_extract_string(doc, '$.transaction_count') as integer), 0) as transaction_count
  from (select *, json_extract_string(doc, '$.address') as address from raw_wallets) r
  where address is not null and address <> '' and length(address) <= 42
), batch as (
  select * from (select *, row_number() over (partition by address order by last_updated desc nulls last,
                                                                            doc_id desc) as rn from s) x
  where rn = 1
)
select w.id, w.address,
       case when b.address is not null then b.transaction_count else w.transaction_count end as transaction_count,
       w.added_at,
       case when b.address is not null then b.last_updated else w.last_updated end as last_updated,
       case when b.address is not null then timestamp '2024-05-03 00:00:00' else w.loaded_at end as loaded_at
from dw_wallets w left join batch b on w.address = b.address
union all
select (select coalesce(max(id), 0) from dw_wallets) + row_number() over (order by address) as id, address,
       transaction_count, added_at, last_updated, timestamp '2024-05-03 00:00:00'
from batch
where address not in (select address from dw_wallets)) y
), stg as (
  select * from (select *, row_number() over (partition by hash
                                              order by coalesce(loaded_at, timestamp '1970-01-01 00:00:00') desc,
                                                       id desc) as rn
                 from lt) t
  where rn = 1
)
select 'dw_wallets' as table_name, (select count(*) from lw) as row_count
union all select 'dw_transactions', (select count(*) from lt)
union all select 'fct_wallet_activity', (select count(*) from lw)
union all select 'dim_wallets', (select count(*) from lw)
union all select 'daily_transaction_summary', (select count(distinct cast("timestamp" as date)) from stg)
