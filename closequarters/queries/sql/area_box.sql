-- The valid reports in the smallest box around the circle, widened by a millionth of a degree.
select *
from valid_positions
where abs(lat - 55.225) <= degrees(50 / 3440.065) + 1e-6
    and abs(lon - 14.245) <= degrees(asin(sin(50 / 3440.065 + radians(1e-6)) / cos(radians(55.225))))
