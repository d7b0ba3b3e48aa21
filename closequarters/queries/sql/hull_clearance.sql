-- Each closest approach against the two vessels' usual lengths.
with lengths as (
    select mmsi, length_m
    from clean_positions
    where length_m > 0
    group by mmsi, length_m
    qualify row_number() over (partition by mmsi order by count(*) desc, length_m) = 1
)
select
    mmsi_a, mmsi_b, collision_time,
    distance_nm * 1852 as distance_meters,
    a.length_m as length_m_a, b.length_m as length_m_b,
    (a.length_m + b.length_m) / 2 as reach_meters,
    distance_meters <= reach_meters as hulls_may_touch
from closest_approach_per_pair
left join lengths a on a.mmsi = mmsi_a
left join lengths b on b.mmsi = mmsi_b
