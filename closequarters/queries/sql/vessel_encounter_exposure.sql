-- Each vessel's episodes against the distance it sailed.
with sailed as (
    select
        mmsi,
        coalesce(sum(segment_nm) filter (kind = 'plausible' and gap_seconds <= 1800), 0) as sailed_nm,
        coalesce(sum(dt_hours) filter (kind = 'plausible' and gap_seconds <= 1800), 0) as sailed_hours
    from judged_steps
    group by mmsi
), sides as (
    select unnest([mmsi_a, mmsi_b]) as mmsi, unnest([mmsi_b, mmsi_a]) as partner, distance_nm
    from encounter_episodes
)
select
    mmsi, sailed_nm, sailed_hours,
    count(partner) as episodes,
    count(*) filter (distance_nm <= 0.05) as contacts,
    count(distinct partner) as partners,
    100 * episodes / nullif(sailed_nm, 0) as episodes_per_100_nm
from sailed
left join sides using (mmsi)
group by mmsi, sailed_nm, sailed_hours
