-- The rows of the archive and the feed, typed, with the outcome of each row-by-row test.
with raw as (
    select 'archive' as source, * from ais_reports
    union all by name
    select 'feed' as source, * replace (make_timestamp(epoch_us(received_at)) as received_at)
    from ais_feed
), typed as (
    select
        source, msg_id, received_at, receiver,
        case when regexp_full_match(report_time, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            then try_strptime(report_time, '%d/%m/%Y %H:%M:%S') end as event_time,
        mobile_type,
        case when regexp_full_match(mmsi, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            and try_cast(mmsi as double) % 1 = 0 then try_cast(mmsi as bigint) end as mmsi,
        case when regexp_full_match(latitude, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            and isfinite(try_cast(latitude as double)) then try_cast(latitude as double) end as lat,
        case when regexp_full_match(longitude, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            and isfinite(try_cast(longitude as double)) then try_cast(longitude as double) end as lon,
        lower(coalesce(nav_status, '')) as nav_status,
        case when regexp_full_match(sog, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            and isfinite(try_cast(sog as double)) then try_cast(sog as double) end as sog,
        case when regexp_full_match(cog, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            and isfinite(try_cast(cog as double)) then try_cast(cog as double) end as cog,
        trim(coalesce(vessel_name, ''), ' ') as name,
        ship_type,
        case when regexp_full_match(length_m, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            and isfinite(try_cast(length_m as double)) then try_cast(length_m as double) end as length_m,
        case when regexp_full_match(width_m, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            and isfinite(try_cast(width_m as double)) then try_cast(width_m as double) end as width_m
    from raw
)
select
    *,
    2 * 3440.065 * asin(sqrt(least(1, greatest(0,
        pow(sin(radians(55.225 - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(55.225))
        * pow(sin(radians(14.245 - lon) / 2), 2))))) as distance_to_center_nm,
    coalesce(event_time >= '2021-12-01' and event_time < '2022-01-01', false) as in_period,
    coalesce(mmsi between 100000000 and 999999999, false) as has_vessel_id,
    coalesce(lat between -90 and 90 and lon between -180 and 180, false) as has_position,
    in_period and has_vessel_id and has_position as is_valid,
    is_valid and distance_to_center_nm <= 50 as in_area,
    in_area and coalesce(sog between 1 and 55, false)
        and not regexp_matches(nav_status, 'anchor|moored|aground|not defined|reserved') as is_moving
from typed
