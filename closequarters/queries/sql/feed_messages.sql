-- Each message of the feed once, with its outcome.
select distinct
    *,
    case
        when not is_valid then 'invalid'
        when received_at < event_time then 'early'
        when received_at > event_time + interval 600 seconds then 'late'
        else 'timely'
    end as outcome
from typed_rows
where source = 'feed'
