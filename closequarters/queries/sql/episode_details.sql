-- Each episode's span and size, with all columns of its closest candidate.
with gaps as (
    select *, epoch(collision_time) - epoch(lag(collision_time) over pair) as gap
    from ranked_candidates
    window pair as (partition by mmsi_a, mmsi_b order by collision_time)
), numbered as (
    select
        *,
        count(*) filter (gap > 600) over (partition by mmsi_a, mmsi_b order by collision_time) as episode_no
    from gaps
)
select
    *,
    min(collision_time) over episode as start_time,
    max(collision_time) over episode as end_time,
    count(*) over episode as candidates
from numbered
window episode as (partition by mmsi_a, mmsi_b, episode_no)
qualify encounter_rank = min(encounter_rank) over episode
