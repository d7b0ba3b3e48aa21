-- Chains of simultaneous, nearby episodes with three or more vessels.
with recursive episodes as (
    select *, row_number() over (order by start_time, mmsi_a, mmsi_b) as id from encounter_episodes
), sides as (
    select *, unnest([mmsi_a, mmsi_b]) as mmsi from episodes
), links as (
    select a.id, b.id as linked
    from sides a
    join sides b using (mmsi)
    where a.start_time <= b.end_time and b.start_time <= a.end_time
        and 2 * 3440.065 * asin(sqrt(
            pow(sin(radians(b.collision_lat - a.collision_lat) / 2), 2)
            + cos(radians(a.collision_lat)) * cos(radians(b.collision_lat))
            * pow(sin(radians(b.collision_lon - a.collision_lon) / 2), 2))) <= 1
), reached (id, origin) as (
    select id, id from episodes
    union
    select linked, origin from reached join links using (id) where origin < linked
)
select
    min(start_time) as start_time, arg_min(mmsi_a, id) as mmsi_a, arg_min(mmsi_b, id) as mmsi_b,
    max(end_time) as end_time,
    count(distinct id) as episodes,
    list(distinct mmsi order by mmsi) as vessels,
    min(distance_nm) as min_distance_nm
from sides
join (select id, min(origin) as incident from reached group by id) using (id)
group by incident
having count(distinct mmsi) >= 3
