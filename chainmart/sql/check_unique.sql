select hash as value, count(*) as occurrences
from dw_transactions
where hash is not null
group by hash
having count(*) > 1
