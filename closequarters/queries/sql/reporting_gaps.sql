-- Silences of over half an hour after a moving report.
select
    mmsi,
    event_time as gap_start,
    lead(event_time) over track as gap_end,
    (epoch(gap_end) - epoch(gap_start))::bigint as gap_seconds,
    lat as from_lat, lon as from_lon,
    lead(lat) over track as to_lat, lead(lon) over track as to_lon,
    2 * 3440.065 * asin(sqrt(
        pow(sin(radians(to_lat - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(to_lat))
        * pow(sin(radians(to_lon - lon) / 2), 2))) as distance_nm
from typed_rows
where source = 'archive' and is_valid
window track as (
    partition by mmsi
    order by event_time, lat, lon, sog nulls first, cog nulls first, name, length_m nulls first,
        width_m nulls first, nav_status, ship_type nulls first, mobile_type nulls first)
qualify is_moving and gap_seconds > 1800
