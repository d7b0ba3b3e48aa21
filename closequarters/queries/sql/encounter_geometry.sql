-- How the two vessels of each episode were heading.
with courses as (
    select *, cog_a >= 0 and cog_a < 360 and cog_b >= 0 and cog_b < 360 as known from episode_details
)
select
    mmsi_a, mmsi_b, start_time, distance_nm,
    if(known, round(least(abs(cog_a - cog_b), 360 - abs(cog_a - cog_b)), 6), null) as course_difference,
    case
        when course_difference is null then 'unknown'
        when course_difference <= 45 then 'same_way'
        when course_difference >= 170 then 'head_on'
        else 'crossing'
    end as situation,
    if(known, sqrt(
        pow(sog_a * sin(radians(cog_a)) - sog_b * sin(radians(cog_b)), 2)
        + pow(sog_a * cos(radians(cog_a)) - sog_b * cos(radians(cog_b)), 2)), null) as relative_speed_knots
from courses
