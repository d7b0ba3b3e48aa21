-- Candidates, pairs and vessels under each combination of limits.
with limits as (
    select *, unnest([30, 60, 120]) as max_delta_seconds
    from (select unnest([0.05, 0.15, 0.25, 0.5, 1.0])::double as max_distance_nm)
)
select
    max_distance_nm, max_delta_seconds,
    count(mmsi_a) as candidates,
    count(distinct (mmsi_a, mmsi_b)) filter (mmsi_a is not null) as vessel_pairs,
    len(list_distinct(list(mmsi_a) || list(mmsi_b))) as vessels
from limits
left join wide_pairs
    on mmsi_a < mmsi_b and distance_nm <= max_distance_nm and time_delta_seconds <= max_delta_seconds
group by all
