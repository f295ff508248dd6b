with fct as (select id as wallet_id from dw_wallets), dim as (select id as wallet_id from dw_wallets)
select wallet_id, count(*) as occurrences
from fct
where wallet_id is not null and wallet_id not in (select wallet_id from dim where wallet_id is not null)
group by wallet_id
