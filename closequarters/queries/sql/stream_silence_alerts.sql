-- Moving messages after which their vessel went unheard for over half an hour.
select msg_id, mmsi, event_time as last_heard, lat, lon, sog
from feed_messages
where outcome = 'timely'
qualify is_moving and event_time + interval 1800 seconds < coalesce(
    lead(event_time) over (partition by mmsi order by event_time, msg_id), max(event_time) over ())
