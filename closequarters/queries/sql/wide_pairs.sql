-- Ordered pairs of clean points of two vessels within two minutes and one mile, the widest limits in use.
select
    a.mmsi as mmsi_a, b.mmsi as mmsi_b, a.name as name_a, b.name as name_b,
    a.event_time as time_a, b.event_time as time_b,
    make_timestamp((epoch(a.event_time) + epoch(b.event_time))::bigint // 2 * 1000000) as collision_time,
    a.lat as lat_a, a.lon as lon_a, b.lat as lat_b, b.lon as lon_b,
    (a.lat + b.lat) / 2 as collision_lat, (a.lon + b.lon) / 2 as collision_lon,
    a.sog as sog_a, b.sog as sog_b, a.cog as cog_a, b.cog as cog_b,
    a.length_m as length_m_a, b.length_m as length_m_b,
    abs(epoch(a.event_time) - epoch(b.event_time))::bigint as time_delta_seconds,
    2 * 3440.065 * asin(sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat))
        * pow(sin(radians(b.lon - a.lon) / 2), 2))) as distance_nm
from clean_positions a
join (select *, event_time + to_hours(step) as near_time from clean_positions, range(-1, 2) steps(step)) b
    on date_trunc('hour', near_time) = date_trunc('hour', a.event_time)
    and b.event_time between a.event_time - interval 120 seconds and a.event_time + interval 120 seconds
where a.mmsi != b.mmsi and distance_nm <= 1
