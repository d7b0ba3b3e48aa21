-- Missing, blank, unreadable and dominant values of each raw column.
with frequencies as (
    select column_name, value, count(is_report) as frequency
    from (select *, true as is_report from ais_reports union all by name select null as is_report)
    unpivot include nulls (value for column_name in (columns(* exclude is_report)))
    group by all
), judged as (
    select
        *,
        regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            and isfinite(try_cast(value as double)) as is_number,
        case
            when column_name = 'report_time' then
                regexp_full_match(value, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                and try_strptime(value, '%d/%m/%Y %H:%M:%S') is not null
            when column_name = 'mmsi' then
                is_number and try_cast(value as double) % 1 = 0 and try_cast(value as bigint) is not null
            else is_number
        end as readable
    from frequencies
)
select
    column_name,
    coalesce(sum(frequency) filter (value is null), 0)::bigint as null_count,
    coalesce(sum(frequency) filter (trim(value, ' ') = ''), 0)::bigint as blank_count,
    case when column_name in (
        'report_time', 'mmsi', 'latitude', 'longitude', 'sog', 'cog', 'length_m', 'width_m')
        then coalesce(sum(frequency) filter (trim(value, ' ') != '' and not readable), 0)::bigint
    end as unreadable_count,
    count(value) as distinct_count,
    max(length(value))::int as max_length,
    first(value order by frequency desc, value) filter (value is not null) as top_value,
    max(frequency) filter (value is not null) as top_count
from judged
group by column_name
