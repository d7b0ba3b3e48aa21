-- Each track around a listed encounter as one ordered path.
select
    encounter_rank, mmsi, collision_time,
    coalesce(
        nullif(first(name order by event_time, lat, lon, sog, cog nulls first, name), ''),
        'Unknown') as track_label,
    count(*) as point_count,
    first(lat order by event_time, lat, lon) as first_lat,
    first(lon order by event_time, lat, lon) as first_lon,
    last(lat order by event_time, lat, lon) as last_lat,
    last(lon order by event_time, lat, lon) as last_lon,
    list(struct_pack(event_time, lat, lon) order by event_time, lat, lon) as path
from trajectory_window
join top_encounters using (encounter_rank)
group by encounter_rank, mmsi, collision_time
