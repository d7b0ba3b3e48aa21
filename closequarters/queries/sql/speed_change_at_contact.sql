-- Each vessel's mean speed in the ten minutes either side of a contact.
select
    mmsi_a, mmsi_b, start_time, e.mmsi, collision_time,
    count(*) filter (event_time <= collision_time) as reports_before,
    count(*) filter (event_time > collision_time) as reports_after,
    avg(sog) filter (event_time <= collision_time) as mean_sog_before,
    avg(sog) filter (event_time > collision_time) as mean_sog_after,
    mean_sog_after / nullif(mean_sog_before, 0) as speed_ratio
from (select *, unnest([mmsi_a, mmsi_b]) as mmsi from encounter_episodes where distance_nm <= 0.05) e
left join valid_positions v
    on v.mmsi = e.mmsi and sog between 0 and 55 and abs(epoch(event_time) - epoch(collision_time)) <= 600
group by mmsi_a, mmsi_b, start_time, e.mmsi, collision_time
