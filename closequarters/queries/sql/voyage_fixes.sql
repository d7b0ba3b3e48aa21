-- Track fixes with the start of the voyage they belong to.
with numbered as (
    select
        *,
        count(*) filter (seconds_to_next > 1800) over (partition by mmsi order by event_time desc)
            as later_voyages
    from track_fixes
)
select *, min(event_time) over (partition by mmsi, later_voyages) as start_time
from numbered
