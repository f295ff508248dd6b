with p as (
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
select hash, id from new
