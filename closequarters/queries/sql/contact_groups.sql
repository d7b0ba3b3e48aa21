-- Vessels joined by chains of contacts.
with recursive links as (
    select distinct unnest([mmsi_a, mmsi_b]) as mmsi, unnest([mmsi_b, mmsi_a]) as partner
    from encounter_candidates
    where distance_nm <= 0.05
), reached (mmsi, origin) as (
    select mmsi, mmsi from links
    union
    select partner, origin from reached join links using (mmsi) where origin < partner
), members as (
    select mmsi, min(origin) as group_id from reached group by mmsi
)
select mmsi, group_id, count(*) over (partition by group_id) as group_size, count(*) as partners
from members
join links using (mmsi)
group by mmsi, group_id
