-- Passages from one harbor to another, with the median length and the episodes of those heard throughout.
with passages as (
    select
        mmsi, lag(harbor_id) over calls as from_harbor_id, harbor_id as to_harbor_id,
        lag(end_time) over calls as departure, start_time as arrival
    from vessel_stops
    where harbor_id is not null
    window calls as (partition by mmsi order by start_time)
    qualify from_harbor_id != to_harbor_id
), silences as (
    select mmsi, lag(event_time) over (partition by mmsi order by event_time) as last_heard, event_time as heard_again
    from deduplicate_reports
    qualify epoch(heard_again) - epoch(last_heard) > 1800
), judged as (
    select *, not exists (
        from silences s where s.mmsi = p.mmsi and last_heard >= departure and heard_again <= arrival) as tracked
    from passages p
), met as (
    select distinct from_harbor_id, to_harbor_id, mmsi_a, mmsi_b, start_time, distance_nm
    from judged
    join (select *, unnest([mmsi_a, mmsi_b]) as mmsi from encounter_episodes) using (mmsi)
    where tracked and collision_time between departure and arrival
), routes as (
    select
        from_harbor_id, to_harbor_id, count(*) as passages, count(distinct mmsi) as vessels,
        count(*) filter (tracked) as tracked_passages,
        median(epoch(arrival) - epoch(departure)) filter (tracked) as median_seconds
    from judged
    group by all
)
select routes.*, count(distance_nm) as episodes, count(*) filter (distance_nm <= 0.05) as contacts
from routes
left join met using (from_harbor_id, to_harbor_id)
group by all
