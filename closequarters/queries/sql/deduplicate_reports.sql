-- The first valid report of each vessel and second.
select
    mmsi, event_time, lat, lon, sog, cog, name,
    count(*) over same_second as copies,
    count(distinct (lat, lon)) over same_second as distinct_places
from valid_positions
window same_second as (partition by mmsi, event_time)
qualify row_number() over (same_second order by lat, lon, sog nulls first, cog nulls first, name) = 1
