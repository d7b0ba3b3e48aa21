-- The episodes in no harbor, with the nearest one.
with distances as (
    select
        e.*, harbor_id, radius_nm,
        2 * 3440.065 * asin(sqrt(
            pow(sin(radians(center_lat - collision_lat) / 2), 2)
            + cos(radians(collision_lat)) * cos(radians(center_lat))
            * pow(sin(radians(center_lon - collision_lon) / 2), 2))) as to_center
    from encounter_episodes e
    left join harbors on true
)
select
    mmsi_a, mmsi_b, start_time, collision_time, collision_lat, collision_lon, distance_nm,
    first(harbor_id order by to_center, harbor_id) as nearest_harbor_id,
    min(to_center) as harbor_distance_nm
from distances
group by all
having count(*) filter (to_center <= radius_nm) = 0
