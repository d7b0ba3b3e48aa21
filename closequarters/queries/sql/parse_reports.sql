-- Every archived report, typed.
select
    event_time, mobile_type, mmsi, lat, lon, nav_status, sog, cog, name, ship_type, length_m, width_m
from typed_rows
where source = 'archive'
