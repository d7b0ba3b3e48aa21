-- Both vessels' clean points within ten minutes of each listed encounter.
select encounter_rank, mmsi, name, event_time, lat, lon, sog, cog
from (select *, unnest([mmsi_a, mmsi_b]) as mmsi from top_encounters)
join clean_positions using (mmsi)
where abs(epoch(event_time) - epoch(collision_time)) <= 600
