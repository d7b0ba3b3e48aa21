-- The hundred closest alerts.
select
    row_number() over (
        order by round(distance_nm, 9), time_delta_seconds, mmsi_a, mmsi_b, msg_id_a, msg_id_b
    )::int as encounter_rank,
    msg_id_a, msg_id_b, mmsi_a, mmsi_b, collision_time, time_delta_seconds, distance_nm
from stream_encounter_alerts
qualify encounter_rank <= 100
