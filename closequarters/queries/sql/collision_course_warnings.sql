-- Pairs that would pass within a quarter of a mile in the next ten minutes.
with latest as (
    select
        *, date_trunc('minute', event_time) as minute_start,
        sog * sin(radians(cog)) / 3600 as east_rate, sog * cos(radians(cog)) / 3600 as north_rate
    from clean_positions
    where cog >= 0 and cog < 360
    qualify 1 = row_number() over (
        partition by mmsi, minute_start order by event_time desc, lat desc, lon desc, sog desc, cog desc)
), pairs as (
    select
        minute_start, a.mmsi as mmsi_a, b.mmsi as mmsi_b,
        2 * 3440.065 * asin(sqrt(
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat))
            * pow(sin(radians(b.lon - a.lon) / 2), 2))) as range_nm,
        greatest(epoch(b.event_time) - epoch(a.event_time), 0) as age_a,
        greatest(epoch(a.event_time) - epoch(b.event_time), 0) as age_b,
        (b.lon - a.lon) * 60 * cos(radians((a.lat + b.lat) / 2))
            + b.east_rate * age_b - a.east_rate * age_a as x,
        (b.lat - a.lat) * 60 + b.north_rate * age_b - a.north_rate * age_a as y,
        b.east_rate - a.east_rate as vx,
        b.north_rate - a.north_rate as vy
    from latest a
    join latest b using (minute_start)
    where a.mmsi < b.mmsi
)
select
    minute_start, mmsi_a, mmsi_b, range_nm,
    -(x * vx + y * vy) / nullif(vx * vx + vy * vy, 0) as approach_seconds,
    sqrt(pow(x + vx * approach_seconds, 2) + pow(y + vy * approach_seconds, 2)) as approach_nm
from pairs
where range_nm <= 1 and approach_seconds between 1 and 600 and approach_nm <= 0.25
