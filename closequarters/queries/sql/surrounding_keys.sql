-- Each clean point under its own map key and the 26 around it.
select
    mmsi,
    time_bucket + step // 9 - 1 as time_bucket,
    lat_cell + step // 3 % 3 - 1 as lat_cell,
    lon_cell + step % 3 - 1 as lon_cell,
    step = 13 as is_own
from (select *, unnest(range(27)) as step from space_time_keys)
