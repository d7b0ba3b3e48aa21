-- The clean points among the timely messages.
select
    msg_id, mmsi, event_time, lat, lon, sog, cog, name,
    (epoch(event_time) - epoch(lag(event_time) over track)) / 3600 as dt_hours,
    2 * 3440.065 * asin(sqrt(
        pow(sin(radians(lag(lat) over track - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(lag(lat) over track))
        * pow(sin(radians(lag(lon) over track - lon) / 2), 2))) as segment_nm,
    segment_nm / nullif(dt_hours, 0) as observed_speed_knots
from feed_messages
where outcome = 'timely' and is_moving
window track as (
    partition by mmsi
    order by event_time, lat, lon, sog nulls first, cog nulls first, name, length_m nulls first,
        width_m nulls first, nav_status, ship_type nulls first, mobile_type nulls first, msg_id)
qualify dt_hours is null or dt_hours = 0 or (dt_hours >= 30 / 3600 and observed_speed_knots <= 65)
