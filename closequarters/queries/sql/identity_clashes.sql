-- The days on which an id makes ten or more impossible leaps.
with steps as (
    select
        mmsi, name, event_time::date as event_day,
        epoch(event_time) - epoch(lag(event_time) over track) as gap,
        2 * 3440.065 * asin(sqrt(
            pow(sin(radians(lag(lat) over track - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(lag(lat) over track))
            * pow(sin(radians(lag(lon) over track - lon) / 2), 2))) as step_nm,
        step_nm > 1 and (gap = 0 or step_nm / (gap / 3600) > 65) as is_leap
    from valid_positions
    window track as (partition by mmsi, event_time::date order by event_time, lat, lon)
)
select
    mmsi, event_day,
    count(*) as reports,
    count(*) filter (is_leap) as leaps,
    max(step_nm) filter (is_leap) as longest_leap_nm,
    count(distinct nullif(name, '')) as distinct_names
from steps
group by all
having leaps >= 10
