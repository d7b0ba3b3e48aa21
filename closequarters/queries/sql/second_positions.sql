-- Every vessel's position at every second at which it has one.
with seconds as (
    select
        *,
        unnest(range(
            if(seconds_to_next <= 600 and nm_to_next / (seconds_to_next / 3600) <= 65, seconds_to_next, 1)
        )) as elapsed
    from track_fixes
)
select
    mmsi,
    event_time + to_seconds(elapsed) as instant,
    lat + coalesce((next_lat - lat) * elapsed / seconds_to_next, 0) as lat,
    lon + coalesce((next_lon - lon) * elapsed / seconds_to_next, 0) as lon,
    elapsed > 0 as interpolated
from seconds
