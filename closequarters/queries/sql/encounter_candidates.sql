-- Pairs of clean points within 60 seconds and a quarter of a mile.
select *
from wide_pairs
where mmsi_a < mmsi_b and time_delta_seconds <= 60 and distance_nm <= 0.25
