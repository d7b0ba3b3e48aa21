-- The steps that pass the jump gate.
select * exclude (gap_seconds, kind)
from judged_steps
where kind not in ('short_gap', 'jump')
