-- Traffic per map cell and direction, and per cell in all directions.
with points as (
    select
        mmsi, sog,
        floor(lat / 0.02::double)::bigint as lat_cell,
        floor(lon / 0.02::double)::bigint as lon_cell,
        unnest(['all', case
            when cog is null or cog < 0 or cog >= 360 then 'unknown'
            when cog < 90 then 'ne'
            when cog < 180 then 'se'
            when cog < 270 then 'sw'
            else 'nw'
        end]) as direction
    from clean_positions
)
select
    lat_cell, lon_cell, direction,
    count(*) as points, count(distinct mmsi) as vessels, avg(sog) as mean_sog
from points
group by all
