-- How far each vessel of an episode turned and slowed in the ten minutes up to the closest moment.
with believable as (
    select mmsi, event_time, lat, lon, sog, if(sog >= 1 and cog >= 0 and cog < 360, cog, null) as course
    from valid_positions
    where sog between 0 and 55
    qualify row_number() over (partition by mmsi, event_time order by lat, lon, sog, course nulls first) = 1
), nearby as (
    select mmsi_a, mmsi_b, start_time, p.*
    from (select *, unnest([mmsi_a, mmsi_b]) as mmsi from encounter_episodes) e
    join believable p on p.mmsi = e.mmsi and epoch(collision_time) - epoch(event_time) between 0 and 600
    where 2 * 3440.065 * asin(least(1, sqrt(
            pow(sin(radians(collision_lat - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(collision_lat)) * pow(sin(radians(collision_lon - lon) / 2), 2))))
        <= 0.25 + (epoch(collision_time) - epoch(event_time) + 60) / 3600 * 65
), changes as (
    select
        *,
        abs(course - first_value(course ignore nulls) over earlier) as turn,
        sog / first_value(if(sog >= 1, sog, null) ignore nulls) over earlier as speed_kept
    from nearby
    window earlier as (
        partition by mmsi_a, mmsi_b, start_time, mmsi
        order by event_time rows between unbounded preceding and 1 preceding)
)
select
    mmsi_a, mmsi_b, start_time, distance_nm, mmsi,
    round(max(least(turn, 360 - turn)), 6) as greatest_turn,
    min(speed_kept) as least_speed_kept,
    greatest_turn >= 20 or least_speed_kept <= 0.5 as took_action
from (select *, unnest([mmsi_a, mmsi_b]) as mmsi from encounter_episodes)
left join changes using (mmsi_a, mmsi_b, start_time, mmsi)
group by mmsi_a, mmsi_b, start_time, distance_nm, mmsi
