-- The days and pairs whose candidates change when the reports that only the feed has are added.
with added as (
    select distinct msg_id, mmsi, event_time, lat, lon
    from typed_rows
    anti join parse_reports using (mmsi, event_time, lat, lon)
    where source = 'feed' and is_moving
), moving as (
    select mmsi, event_time, lat, lon from moving_positions
    union all
    select mmsi, event_time, lat, lon from added
), clean as (
    select
        *,
        epoch(event_time) - epoch(lag(event_time) over track) as gap,
        2 * 3440.065 * asin(sqrt(
            pow(sin(radians(lag(lat) over track - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(lag(lat) over track))
            * pow(sin(radians(lag(lon) over track - lon) / 2), 2))) as segment_nm
    from moving
    window track as (partition by mmsi order by event_time, lat, lon)
    qualify gap is null or gap = 0 or (gap >= 30 and segment_nm / (gap / 3600) <= 65)
), candidates as (
    select
        true as is_new, a.mmsi as mmsi_a, b.mmsi as mmsi_b,
        make_timestamp((epoch_us(a.event_time) + epoch_us(b.event_time)) // 2)::date as event_day,
        2 * 3440.065 * asin(sqrt(
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat))
            * pow(sin(radians(b.lon - a.lon) / 2), 2))) as distance_nm
    from clean a
    join (select *, event_time + to_hours(step) as near_time from clean, range(-1, 2) steps(step)) b
        on date_trunc('hour', near_time) = date_trunc('hour', a.event_time)
        and b.event_time between a.event_time - interval 60 seconds and a.event_time + interval 60 seconds
    where a.mmsi < b.mmsi and distance_nm <= 0.25
    union all
    select false, mmsi_a, mmsi_b, collision_time::date, distance_nm from encounter_candidates
), totals as (
    select
        event_day, mmsi_a, mmsi_b,
        count(*) filter (not is_new) as old_candidates,
        count(*) filter (is_new) as new_candidates,
        min(distance_nm) filter (not is_new) as old_distance_nm,
        min(distance_nm) filter (is_new) as new_distance_nm
    from candidates
    group by all
)
select
    event_day, mmsi_a, mmsi_b,
    case when old_candidates = 0 then 'added' when new_candidates = 0 then 'withdrawn' else 'revised' end
        as change_kind,
    old_candidates, new_candidates, old_distance_nm, new_distance_nm
from totals
where old_candidates != new_candidates or round(old_distance_nm, 9) != round(new_distance_nm, 9)
