-- Each clean position with its minute and map cell.
select
    mmsi, event_time, lat, lon,
    floor(epoch(event_time) / 60)::bigint as time_bucket,
    floor(lat / 0.02::double)::bigint as lat_cell,
    floor(lon / 0.02::double)::bigint as lon_cell
from clean_positions
