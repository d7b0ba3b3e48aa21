-- One row per valid position in the archive or the feed.
select
    mmsi, event_time, lat, lon, sog, cog, nav_status, name,
    if(count(distinct source) over same_position = 2, 'both', source) as origin,
    msg_id
from typed_rows
where is_valid
window same_position as (partition by mmsi, event_time, lat, lon)
qualify 1 = row_number() over (
    same_position order by msg_id desc nulls last, sog nulls first, cog nulls first, name,
        length_m nulls first, width_m nulls first, nav_status)
