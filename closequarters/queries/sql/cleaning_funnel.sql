-- Rows and vessels left after each cleaning rule.
with reports as (
    select * from typed_rows where source = 'archive'
), stages (stage_no, stage, rows_left, vessels_left) as (
    select 1, 'read', count(*), count(distinct mmsi)
    from reports
    union all
    select 2, 'period', count(*), count(distinct mmsi)
    from reports where in_period
    union all
    select 3, 'mmsi', count(*), count(distinct mmsi)
    from reports where in_period and has_vessel_id
    union all
    select 4, 'coordinates', count(*), count(distinct mmsi)
    from reports where is_valid
    union all
    select 5, 'area', count(*), count(distinct mmsi)
    from reports where in_area
    union all
    select 6, 'speed_present', count(*), count(distinct mmsi)
    from reports where in_area and sog is not null
    union all
    select 7, 'speed_range', count(*), count(distinct mmsi)
    from reports where in_area and sog between 1 and 55
    union all
    select 8, 'status', count(*), count(distinct mmsi)
    from reports where is_moving
    union all
    select 9, 'short_gap', count(*), count(distinct mmsi)
    from judged_steps where kind != 'short_gap'
    union all
    select 10, 'jump', count(*), count(distinct mmsi)
    from clean_positions
)
select
    stage_no, stage, rows_left,
    coalesce(lag(rows_left) over (order by stage_no) - rows_left, 0) as rows_removed,
    vessels_left
from stages
