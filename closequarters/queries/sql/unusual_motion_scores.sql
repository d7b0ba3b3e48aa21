-- The surprise of the last week's motions, given the weeks before.
with motions as (
    select
        mmsi, event_time::date as event_day, event_time < '2021-12-25' as learned,
        floor(lat / 0.1::double) as lat_cell, floor(lon / 0.1::double) as lon_cell,
        floor(cog / 45) as course_band, least(floor(sog / 5), 5) as speed_band
    from clean_positions
    where cog >= 0 and cog < 360
), scored as (
    select
        *,
        count(*) filter (learned) over (partition by lat_cell, lon_cell) as in_cell,
        count(*) filter (learned) over (partition by lat_cell, lon_cell, course_band, speed_band) as alike,
        ln((in_cell + 48) / (alike + 1)) as surprise
    from motions
)
select mmsi, event_day, count(*) as points, avg(surprise) as mean_surprise, max(surprise) as max_surprise
from scored
where not learned
group by all
