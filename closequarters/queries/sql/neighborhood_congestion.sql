-- Points and vessels in and around each occupied map key.
select
    time_bucket, lat_cell, lon_cell,
    count(*) filter (is_own) as points,
    count(distinct mmsi) filter (is_own) as vessels,
    count(*) as nearby_points,
    count(distinct mmsi) as nearby_vessels
from surrounding_keys
group by all
having points > 0
