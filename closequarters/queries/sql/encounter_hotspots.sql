-- Episodes per map cell, against the traffic there.
with cells as (
    select
        floor(collision_lat / 0.02::double)::bigint as lat_cell,
        floor(collision_lon / 0.02::double)::bigint as lon_cell,
        count(*) as episodes,
        count(*) filter (distance_nm <= 0.05) as contacts,
        len(list_distinct(list(mmsi_a) || list(mmsi_b))) as vessels,
        min(distance_nm) as min_distance_nm
    from encounter_episodes
    group by all
), traffic as (
    select lat_cell, lon_cell, count(distinct (mmsi, time_bucket)) as minutes
    from space_time_keys
    group by all
)
select
    cells.*,
    coalesce(minutes, 0) as vessel_minutes,
    60 * episodes / minutes as episodes_per_vessel_hour
from cells
left join traffic using (lat_cell, lon_cell)
