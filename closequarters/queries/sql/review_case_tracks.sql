-- The clean points of the vessels that each review names, within ten minutes of its time.
with cases as (
    select distinct review_id, epoch_us(case_time) as case_micros, try_cast(typed as bigint) as mmsi
    from (select *, unnest([mmsi_one, mmsi_two]) as typed from encounter_reviews)
    where regexp_full_match(typed, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        and try_cast(typed as double) % 1 = 0
)
select
    review_id, mmsi, name, event_time,
    floor((epoch_us(event_time) - case_micros) / 1e6)::bigint as offset_seconds,
    lat, lon, sog, cog
from cases
join clean_positions using (mmsi)
where abs(epoch_us(event_time) - case_micros) <= 600000000
