-- One row per meeting of two vessels.
select
    mmsi_a, mmsi_b, start_time, end_time,
    (epoch(end_time) - epoch(start_time))::bigint as duration_seconds,
    candidates, collision_time, collision_lat, collision_lon, distance_nm
from episode_details
