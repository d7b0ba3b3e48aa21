-- Each pair's closest candidate when cleaning has no area test.
with clean as (
    select
        mmsi, event_time, lat, lon,
        epoch(event_time) - epoch(lag(event_time) over track) as gap,
        2 * 3440.065 * asin(sqrt(
            pow(sin(radians(lag(lat) over track - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(lag(lat) over track))
            * pow(sin(radians(lag(lon) over track - lon) / 2), 2))) as segment_nm
    from valid_positions
    where sog between 1 and 55
        and not regexp_matches(nav_status, 'anchor|moored|aground|not defined|reserved')
    window track as (partition by mmsi order by event_time, lat, lon)
    qualify gap is null or gap = 0 or (gap >= 30 and segment_nm / (gap / 3600) <= 65)
)
select
    a.mmsi as mmsi_a, b.mmsi as mmsi_b,
    count(*) over pair as candidates,
    a.event_time as time_a, b.event_time as time_b,
    a.lat as lat_a, a.lon as lon_a, b.lat as lat_b, b.lon as lon_b,
    2 * 3440.065 * asin(sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat))
        * pow(sin(radians(b.lon - a.lon) / 2), 2))) as distance_nm
from clean a
join (select *, event_time + to_hours(step) as near_time from clean, range(-1, 2) steps(step)) b
    on date_trunc('hour', near_time) = date_trunc('hour', a.event_time)
    and b.event_time between a.event_time - interval 60 seconds and a.event_time + interval 60 seconds
where a.mmsi < b.mmsi and distance_nm <= 0.25
window pair as (partition by a.mmsi, b.mmsi)
qualify 1 = row_number() over (
    pair order by round(distance_nm, 9), abs(epoch(time_a) - epoch(time_b)), time_a, time_b,
        lat_a, lon_a, lat_b, lon_b)
