-- The candidates within contact distance.
select
    mmsi_a, mmsi_b, name_a, name_b, time_a, time_b, collision_time, collision_lat, collision_lon,
    time_delta_seconds, distance_nm, distance_meters
from named_candidates
where distance_nm <= 0.05
