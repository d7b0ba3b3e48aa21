-- Each vessel's newest valid message.
select mmsi, msg_id, event_time, lat, lon, sog, cog, nav_status, name
from feed_messages
where is_valid
qualify row_number() over (partition by mmsi order by event_time desc, msg_id desc) = 1
