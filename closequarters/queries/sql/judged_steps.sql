-- Track steps with their gap in seconds and the kind of step that the jump gate sees.
select
    *,
    round(dt_hours * 3600)::bigint as gap_seconds,
    case
        when dt_hours is null then 'first'
        when gap_seconds = 0 then 'same_second'
        when gap_seconds < 30 then 'short_gap'
        when observed_speed_knots > 65 then 'jump'
        else 'plausible'
    end as kind
from track_steps
