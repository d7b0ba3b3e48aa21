-- Every message with its outcome.
select msg_id, received_at, outcome, event_time, mmsi, lat, lon, sog
from feed_messages
