-- The hundred closest candidates.
select *
from ranked_candidates
where encounter_rank <= 100
