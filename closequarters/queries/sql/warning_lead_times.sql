-- How often and how early each episode was warned of in the ten whole minutes before its closest moment.
select
    e.mmsi_a, e.mmsi_b, start_time, collision_time, distance_nm,
    count(minute_start) as warnings,
    (epoch(collision_time) - epoch(min(minute_start)) - 60)::bigint as lead_seconds
from encounter_episodes e
left join collision_course_warnings w
    on w.mmsi_a = e.mmsi_a and w.mmsi_b = e.mmsi_b
    and date_diff('minute', minute_start, collision_time) between 1 and 10
group by e.mmsi_a, e.mmsi_b, start_time, collision_time, distance_nm
