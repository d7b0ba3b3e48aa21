-- Each distinct clean position with its nearest neighbor.
select mmsi, event_time, lat, lon, mmsi_b as nearest_mmsi, distance_nm, time_delta_seconds
from clean_positions
left join (select * from wide_pairs where time_delta_seconds <= 60)
    on mmsi = mmsi_a and event_time = time_a and lat = lat_a and lon = lon_a
qualify 1 = row_number() over (
    partition by mmsi, event_time, lat, lon order by round(distance_nm, 9), time_delta_seconds, mmsi_b)
