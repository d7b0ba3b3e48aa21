-- Runs of equal names per vessel id.
with names as (
    select mmsi, event_time, min(name) as name from valid_positions where name != '' group by all
), changes as (
    select *, name is distinct from lag(name) over (partition by mmsi order by event_time) as changed
    from names
), versions as (
    select *, count(*) filter (changed) over (partition by mmsi order by event_time) as version_no
    from changes
)
select
    mmsi, version_no, name,
    min(event_time) as valid_from,
    lead(min(event_time)) over (partition by mmsi order by version_no) as valid_to,
    count(*) as seconds_seen
from versions
group by mmsi, version_no, name
