-- Pairs that each spent twenty minutes or more near the other.
with heard as (
    select mmsi, count(distinct time_bucket) as minutes from space_time_keys group by mmsi
)
select
    mmsi_a, mmsi_b,
    count(distinct date_trunc('minute', time_a)) as minutes_near_a,
    count(distinct date_trunc('minute', time_b)) as minutes_near_b,
    minutes_near_a / min(a.minutes) as share_a,
    minutes_near_b / min(b.minutes) as share_b,
    min(collision_time) as first_met,
    max(collision_time) as last_met
from encounter_candidates
join heard a on a.mmsi = mmsi_a
join heard b on b.mmsi = mmsi_b
group by mmsi_a, mmsi_b
having least(minutes_near_a, minutes_near_b) >= 20
