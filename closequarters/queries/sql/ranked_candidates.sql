-- All candidates numbered in order of closeness.
select
    row_number() over (
        order by round(distance_nm, 9), time_delta_seconds, mmsi_a, mmsi_b, time_a, time_b,
            lat_a, lon_a, lat_b, lon_b, name_a, name_b, sog_a, sog_b, cog_a nulls first,
            cog_b nulls first, length_m_a nulls first, length_m_b nulls first)::int as encounter_rank,
    *
from encounter_candidates
