-- Each day's clean points and the candidates whose later report falls in it.
select
    event_day, clean_points,
    count(mmsi_a) as candidates,
    count(distinct (mmsi_a, mmsi_b)) filter (mmsi_a is not null) as vessel_pairs,
    min(distance_nm) as min_distance_nm
from (select event_time::date as event_day, count(*) as clean_points from clean_positions group by all)
left join encounter_candidates on event_day = greatest(time_a, time_b)::date
group by all
