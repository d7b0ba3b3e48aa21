-- The valid reports with their distance to the center.
select
    event_time, mobile_type, mmsi, lat, lon, nav_status, sog, cog, name, ship_type, length_m, width_m,
    distance_to_center_nm
from typed_rows
where source = 'archive' and is_valid
