-- The close pairs among the live clean points.
select
    a.msg_id as msg_id_a, b.msg_id as msg_id_b, a.mmsi as mmsi_a, b.mmsi as mmsi_b,
    make_timestamp((epoch(a.event_time) + epoch(b.event_time))::bigint // 2 * 1000000) as collision_time,
    (a.lat + b.lat) / 2 as collision_lat, (a.lon + b.lon) / 2 as collision_lon,
    abs(epoch(a.event_time) - epoch(b.event_time))::bigint as time_delta_seconds,
    2 * 3440.065 * asin(sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat))
        * pow(sin(radians(b.lon - a.lon) / 2), 2))) as distance_nm,
    distance_nm <= 0.05 as likely_physical_collision
from stream_clean_positions a
join stream_clean_positions b
    on b.event_time between a.event_time - interval 60 seconds and a.event_time + interval 60 seconds
where a.mmsi < b.mmsi and distance_nm <= 0.25
