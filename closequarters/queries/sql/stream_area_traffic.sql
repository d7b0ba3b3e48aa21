-- Timely messages in the area per ten-minute window, every five minutes.
with windows as (
    select *, time_bucket(interval 5 minutes, event_time) - to_minutes(unnest([0, 5])) as window_start
    from feed_messages
    where outcome = 'timely' and in_area
)
select
    window_start,
    count(*) as messages,
    count(distinct mmsi) as vessels,
    count(distinct mmsi) filter (is_moving) as moving_vessels,
    avg(sog) filter (is_moving) as mean_moving_sog
from windows
group by all
