-- Each episode within contact distance, with the first harmless explanation that fits it.
with aftermath as (
    select mmsi_a, mmsi_b, start_time, min(speed_ratio) as least_speed_ratio, bool_or(reports_after = 0) as fell_silent
    from speed_change_at_contact
    group by all
), distances as (
    select
        *,
        2 * 3440.065 * asin(sqrt(
            pow(sin(radians(center_lat - collision_lat) / 2), 2)
            + cos(radians(collision_lat)) * cos(radians(center_lat))
            * pow(sin(radians(center_lon - collision_lon) / 2), 2))) as to_center
    from encounter_episodes
    left join harbors on true
), located as (
    select
        mmsi_a, mmsi_b, start_time, duration_seconds, collision_time, collision_lat, collision_lon, distance_nm,
        first(harbor_id order by to_center, harbor_id) filter (to_center <= radius_nm) as harbor_id
    from distances
    group by all
)
select
    *,
    case
        when harbor_id is not null then 'in_harbor'
        when duration_seconds >= 900 then 'in_company'
        when fell_silent or least_speed_ratio <= 0.5 then 'suspected_collision'
        else 'sailed_on'
    end as assessment
from located
join aftermath using (mmsi_a, mmsi_b, start_time)
