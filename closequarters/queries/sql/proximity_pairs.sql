-- The number of candidates of each vessel pair.
select mmsi_a, mmsi_b, count(*) as candidates
from encounter_candidates
group by all
