-- Per day, each vessel's closest pass of another that lay still in the area outside all harbors.
with still as (
    select *
    from area_positions
    where sog >= 0 and sog < 1 and not exists (
        select * from harbors
        where radius_nm >= 2 * 3440.065 * asin(sqrt(
            pow(sin(radians(center_lat - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(center_lat))
            * pow(sin(radians(center_lon - lon) / 2), 2))))
), passes as (
    select
        a.event_time::date as event_day, a.mmsi as moving_mmsi, b.mmsi as still_mmsi,
        a.event_time, a.lat, a.lon, a.sog,
        2 * 3440.065 * asin(sqrt(
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat))
            * pow(sin(radians(b.lon - a.lon) / 2), 2))) as distance_nm
    from clean_positions a
    join still b on b.event_time between a.event_time - interval 60 seconds and a.event_time + interval 60 seconds
    where a.mmsi != b.mmsi and distance_nm <= 0.25
)
select *
from passes
qualify 1 = row_number() over (
    partition by event_day, moving_mmsi, still_mmsi order by round(distance_nm, 9), event_time, lat, lon, sog)
