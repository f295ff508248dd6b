with stg as (
  select id as transaction_id, hash as transaction_hash, lower(wallet_address) as wallet_address,
         lower(from_address) as from_address, lower(to_address) as to_address, value_eth, gas_used, gas_price,
         block_number, is_error, "timestamp" as transaction_timestamp, loaded_at
  from (select *, row_number() over (partition by hash
                                     order by coalesce(loaded_at, timestamp '1970-01-01 00:00:00') desc, id desc) as rn
        from dw_transactions) t
  where rn = 1
), p as (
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
), raw as (
  select * from (
    select hash, value_eth, lower(wallet_address) as wallet_address,
           row_number() over (partition by hash order by fetched_at desc nulls last, doc_id desc) as rn
    from p where hash is not null and hash <> '') x
  where rn = 1
)
select case when s.transaction_hash is null then 'raw_only'
            when r.hash is null then 'warehouse_only'
            when r.value_eth is distinct from s.value_eth or r.wallet_address is distinct from s.wallet_address
              then 'value_mismatch'
            else 'match' end as status,
       count(*) as hashes
from raw r full outer join stg s on r.hash = s.transaction_hash
group by 1
