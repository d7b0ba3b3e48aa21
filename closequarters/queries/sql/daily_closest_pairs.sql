-- The ten closest vessel pairs of each day.
with closest as (
    select *, collision_time::date as event_day
    from ranked_candidates
    qualify encounter_rank = min(encounter_rank) over (partition by event_day, mmsi_a, mmsi_b)
)
select
    event_day,
    row_number() over (partition by event_day order by encounter_rank)::int as day_rank,
    mmsi_a, mmsi_b, collision_time, collision_lat, collision_lon, time_delta_seconds, distance_nm
from closest
qualify day_rank <= 10
