-- Both tracks around the closest encounter.
select * exclude (encounter_rank)
from trajectory_window
where encounter_rank = 1
