-- The positions at whole minutes.
select mmsi, instant as minute_time, lat, lon, interpolated
from second_positions
where instant = date_trunc('minute', instant)
