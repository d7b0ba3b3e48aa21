-- Ranked candidates with completed names and their separation in meters.
select
    c.* replace (
        coalesce(nullif(name_a, ''), a.name, 'Unknown') as name_a,
        coalesce(nullif(name_b, ''), b.name, 'Unknown') as name_b),
    distance_nm * 1852 as distance_meters
from ranked_candidates c
left join vessel_names a on a.mmsi = mmsi_a
left join vessel_names b on b.mmsi = mmsi_b
