-- Touching cells with at least the mean number of episodes.
with recursive hot as (
    select lat_cell, lon_cell, episodes, row_number() over (order by lat_cell, lon_cell) as id
    from encounter_hotspots
    where episodes >= (select avg(episodes) from encounter_hotspots)
), links as (
    select a.id, b.id as linked
    from hot a
    join hot b on abs(a.lat_cell - b.lat_cell) <= 1 and abs(a.lon_cell - b.lon_cell) <= 1
), reached (id, origin) as (
    select id, id from hot
    union
    select linked, origin from reached join links using (id) where origin < linked
)
select
    lat_cell, lon_cell, episodes,
    arg_min(lat_cell, id) over same_region as region_lat_cell,
    arg_min(lon_cell, id) over same_region as region_lon_cell,
    count(*) over same_region as region_cells,
    (sum(episodes) over same_region)::bigint as region_episodes
from hot
join (select id, min(origin) as region_id from reached group by id) using (id)
window same_region as (partition by region_id)
