-- The number of clean points.
select count(*) as clean_points
from clean_positions
