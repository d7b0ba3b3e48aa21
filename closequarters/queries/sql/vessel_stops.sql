-- Runs of still reports that last ten minutes or more, with their harbor.
with marked as (
    select
        *,
        coalesce(
            lag(sog) over track >= 1 or epoch(event_time) - epoch(lag(event_time) over track) > 1800,
            true) as opens
    from deduplicate_reports
    where sog between 0 and 55
    window track as (partition by mmsi order by event_time)
), numbered as (
    select *, count(*) filter (opens) over (partition by mmsi order by event_time) as stop_no
    from marked
    where sog < 1
), stops as (
    select
        mmsi, min(event_time) as start_time, max(event_time) as end_time, count(*) as reports,
        arg_min(lat, event_time) as lat, arg_min(lon, event_time) as lon
    from numbered
    group by mmsi, stop_no
    having epoch(end_time) - epoch(start_time) >= 600
), distances as (
    select
        *,
        2 * 3440.065 * asin(sqrt(
            pow(sin(radians(center_lat - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(center_lat))
            * pow(sin(radians(center_lon - lon) / 2), 2))) as to_center
    from stops
    left join harbors on true
)
select
    mmsi, start_time, end_time, reports, lat, lon,
    first(harbor_id order by to_center, harbor_id) filter (to_center <= radius_nm) as harbor_id
from distances
group by all
