-- The valid reports inside the circle.
select
    event_time, mobile_type, mmsi, lat, lon, nav_status, sog, cog, name, ship_type, length_m, width_m,
    distance_to_center_nm
from typed_rows
where source = 'archive' and in_area
