-- All steps but the jumps.
select * exclude (gap_seconds, kind), kind = 'short_gap' as short_gap
from judged_steps
where kind != 'jump'
