-- The distance of two vessels at each second at which they are within a quarter of a mile.
select
    instant::date as event_day, a.mmsi as mmsi_a, b.mmsi as mmsi_b,
    2 * 3440.065 * asin(sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat))
        * pow(sin(radians(b.lon - a.lon) / 2), 2))) as distance_nm,
    instant
from second_positions a
join second_positions b using (instant)
where a.mmsi < b.mmsi and distance_nm <= 0.25
