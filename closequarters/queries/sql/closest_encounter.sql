-- The closest candidate and the size of the search behind it.
select
    mmsi_a, name_a, mmsi_b, name_b, collision_time,
    collision_lat as collision_latitude, collision_lon as collision_longitude,
    distance_nm, distance_meters, time_delta_seconds,
    distance_nm <= 0.05 as likely_physical_collision,
    (select count(*) from clean_positions) as clean_points_processed,
    (select count(*) from top_encounters) as candidate_pairs_reported
from named_candidates
where encounter_rank = 1
