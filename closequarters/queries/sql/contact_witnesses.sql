-- The third vessels within two miles and ten minutes of each likely contact, nearest first.
with contacts as (
    select * from encounter_episodes where distance_nm <= 0.05
), measured as (
    select
        mmsi_a, mmsi_b, start_time, mmsi, event_time,
        2 * 3440.065 * asin(least(1, sqrt(
            pow(sin(radians(collision_lat - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(collision_lat)) * pow(sin(radians(collision_lon - lon) / 2), 2)
        ))) as apart
    from contacts
    join valid_positions
        on event_time between collision_time - interval 600 seconds and collision_time + interval 600 seconds
    where mmsi not in (mmsi_a, mmsi_b)
), first_sightings as (
    select *
    from measured
    where apart <= 2
    qualify row_number() over (partition by mmsi_a, mmsi_b, start_time, mmsi order by round(apart, 9), event_time) = 1
)
select
    mmsi_a, mmsi_b, start_time, collision_time,
    count(mmsi) as witness_count,
    coalesce(list(mmsi order by round(apart, 9), event_time, mmsi) filter (mmsi is not null), []) as witnesses,
    first(event_time order by round(apart, 9), event_time, mmsi) as nearest_time,
    first(apart order by round(apart, 9), event_time, mmsi) as nearest_distance_nm
from contacts
left join first_sightings using (mmsi_a, mmsi_b, start_time)
group by mmsi_a, mmsi_b, start_time, collision_time
