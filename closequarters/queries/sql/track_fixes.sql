-- The first clean point of each vessel and second, with the way to the next one.
with fixes as (
    select mmsi, event_time, lat, lon, sog
    from clean_positions
    qualify row_number() over (partition by mmsi, event_time order by lat, lon, sog) = 1
)
select
    *,
    lead(lat) over track as next_lat,
    lead(lon) over track as next_lon,
    (epoch(lead(event_time) over track) - epoch(event_time))::bigint as seconds_to_next,
    2 * 3440.065 * asin(sqrt(
        pow(sin(radians(next_lat - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(next_lat))
        * pow(sin(radians(next_lon - lon) / 2), 2))) as nm_to_next
from fixes
window track as (partition by mmsi order by event_time)
