-- The most frequent declared type of each vessel with a clean point.
select mmsi, coalesce(nullif(lower(trim(ship_type, ' ')), ''), 'undefined') as declared_type
from clean_positions
group by mmsi, declared_type
qualify 1 = row_number() over (
    partition by mmsi order by declared_type = 'undefined', count(*) desc, declared_type)
