-- Runs of each pair's alerts at most ten minutes apart.
with gaps as (
    select *, epoch(collision_time) - epoch(lag(collision_time) over pair) as gap
    from stream_encounter_alerts
    window pair as (partition by mmsi_a, mmsi_b order by collision_time)
), numbered as (
    select
        *,
        count(*) filter (gap > 600) over (partition by mmsi_a, mmsi_b order by collision_time) as episode_no
    from gaps
)
select
    mmsi_a, mmsi_b, min(collision_time) as start_time, max(collision_time) as end_time,
    count(*) as alerts, min(distance_nm) as min_distance_nm
from numbered
group by mmsi_a, mmsi_b, episode_no
