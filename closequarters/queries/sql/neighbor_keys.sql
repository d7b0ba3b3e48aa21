-- The number of points around each map key.
select time_bucket, lat_cell, lon_cell, count(*) as nearby_points
from surrounding_keys
group by all
