-- One row per voyage.
select
    mmsi, start_time,
    max(event_time) as end_time,
    arg_min(lat, event_time) as start_lat, arg_min(lon, event_time) as start_lon,
    arg_max(lat, event_time) as end_lat, arg_max(lon, event_time) as end_lon,
    count(*) as points,
    coalesce(sum(nm_to_next) filter (seconds_to_next <= 1800), 0) as length_nm,
    avg(sog) as mean_sog
from voyage_fixes
group by all
