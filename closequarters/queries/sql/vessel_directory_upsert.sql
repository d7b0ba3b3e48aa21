-- Each vessel's latest usable details in the archive or the feed.
select
    mmsi,
    min(event_time) as first_seen,
    max(event_time) as last_seen,
    last(name order by event_time, name) filter (name != '') as name,
    last(ship_type order by event_time, ship_type)
        filter (lower(trim(ship_type, ' ')) not in ('', 'undefined')) as ship_type,
    last(length_m order by event_time, length_m) filter (length_m > 0) as length_m,
    last(width_m order by event_time, width_m) filter (width_m > 0) as width_m
from typed_rows
where is_valid
group by mmsi
