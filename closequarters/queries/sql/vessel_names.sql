-- Each vessel's most frequent name.
select mmsi, name, count(*) as name_points, count(*) over (partition by mmsi) as distinct_names
from clean_positions
where name != ''
group by mmsi, name
qualify row_number() over (partition by mmsi order by count(*) desc, name) = 1
