-- Each vessel's steps by kind.
select
    mmsi,
    count(*) as moving_points,
    count(*) filter (kind = 'same_second') as same_second,
    count(*) filter (kind = 'short_gap') as short_gaps,
    count(*) filter (kind = 'jump') as jumps,
    count(*) filter (kind = 'plausible') as plausible,
    (1 + same_second + plausible) / moving_points as kept_share,
    max(observed_speed_knots) filter (kind = 'jump') as max_jump_knots
from judged_steps
group by mmsi
