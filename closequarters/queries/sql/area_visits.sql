-- Runs of reports inside the circle.
with located as (
    select
        mmsi, event_time,
        2 * 3440.065 * asin(sqrt(
            pow(sin(radians(55.225 - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(55.225))
            * pow(sin(radians(14.245 - lon) / 2), 2))) <= 50 as inside
    from deduplicate_reports
), marked as (
    select
        *,
        if(epoch(event_time) - epoch(lag(event_time) over track) <= 1800, lag(inside) over track, null)
            as inside_before,
        if(epoch(lead(event_time) over track) - epoch(event_time) <= 1800, lead(inside) over track, null)
            as inside_after
    from located
    window track as (partition by mmsi order by event_time)
), numbered as (
    select
        *,
        count(*) filter (inside_before is not true) over (partition by mmsi order by event_time) as visit_no
    from marked
    where inside
)
select
    mmsi, min(event_time) as first_inside, max(event_time) as last_inside, count(*) as reports,
    bool_or(inside_before is false) as seen_entering,
    bool_or(inside_after is false) as seen_leaving
from numbered
group by mmsi, visit_no
