-- The signs that an episode is real.
with sides as (
    select *, unnest([mmsi_a, mmsi_b]) as mmsi, unnest([time_a, time_b]) as own_time from episode_details
), tracks as (
    select
        mmsi_a, mmsi_b, start_time, collision_time, distance_nm, mmsi,
        bool_or(is_clean and event_time < own_time) as seen_before,
        bool_or(is_clean and event_time > own_time) as seen_after,
        bool_or(kind = 'jump') as jumped,
        first(lat order by event_time, lat, lon) filter (is_clean) as first_lat,
        first(lon order by event_time, lat, lon) filter (is_clean) as first_lon
    from sides
    join (select *, kind not in ('jump', 'short_gap') as is_clean from judged_steps) using (mmsi)
    where abs(epoch(event_time) - epoch(collision_time)) <= 600
    group by all
)
select
    mmsi_a, mmsi_b, start_time, a.collision_time, a.distance_nm,
    a.seen_before and b.seen_before as moving_before,
    a.seen_after and b.seen_after as moving_after,
    not (a.jumped or b.jumped) as jump_free,
    round(2 * 3440.065 * asin(sqrt(
        pow(sin(radians(b.first_lat - a.first_lat) / 2), 2)
        + cos(radians(a.first_lat)) * cos(radians(b.first_lat))
        * pow(sin(radians(b.first_lon - a.first_lon) / 2), 2))), 9)
        > round(a.distance_nm, 9) as converging,
    moving_before and moving_after and jump_free and converging as verified
from tracks a
join tracks b using (mmsi_a, mmsi_b, start_time)
where a.mmsi < b.mmsi
