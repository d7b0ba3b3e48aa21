-- Each vessel pair's closest candidate.
select
    mmsi_a, mmsi_b, collision_time, collision_lat, collision_lon, time_delta_seconds, distance_nm,
    distance_nm <= 0.05 as likely_physical_collision,
    count(*) over pair as candidates,
    count(distinct collision_time::date) over pair as days_met
from ranked_candidates
window pair as (partition by mmsi_a, mmsi_b)
qualify encounter_rank = min(encounter_rank) over pair
