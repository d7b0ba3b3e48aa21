-- Episodes per unordered pair of ship types.
select
    least(a.declared_type, b.declared_type) as type_one,
    greatest(a.declared_type, b.declared_type) as type_two,
    count(*) as episodes,
    count(*) filter (distance_nm <= 0.05) as contacts,
    count(distinct (mmsi_a, mmsi_b)) as vessel_pairs,
    median(distance_nm) as median_distance_nm
from encounter_episodes
join vessel_types a on a.mmsi = mmsi_a
join vessel_types b on b.mmsi = mmsi_b
group by all
