-- How the contacts that each rule flags compare with the verdicts of reviews.
with slowed as (
    select
        mmsi_a, mmsi_b, start_time,
        count(*) filter (reports_after = 0 or round(speed_ratio, 9) <= 0.5) = 2 as both_slowed
    from speed_change_at_contact
    group by all
), rules as (
    select unnest(['distance', 'verified', 'both_slowed']) as rule_name
), flagged as (
    select rule_name, mmsi_a, mmsi_b, start_time, end_time
    from encounter_episodes
    join slowed using (mmsi_a, mmsi_b, start_time)
    join verify_encounters using (mmsi_a, mmsi_b, start_time)
    cross join rules
    where case rule_name when 'verified' then verified when 'both_slowed' then both_slowed else true end
), named as (
    select review_id, case_time, min(try_cast(typed as bigint)) as mmsi_a, max(try_cast(typed as bigint)) as mmsi_b
    from (select *, unnest([mmsi_one, mmsi_two]) as typed from encounter_reviews)
    where verdict is not null
        and regexp_full_match(typed, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        and try_cast(typed as double) % 1 = 0
    group by all
), matches as (
    select *
    from flagged
    join named using (mmsi_a, mmsi_b)
    where case_time between start_time - interval 600 seconds and end_time + interval 600 seconds
), predictions as (
    select rule_name, verdict = 'contact' as positive, count(start_time) > 0 as predicted
    from rules
    left join encounter_reviews on verdict is not null
    left join matches using (rule_name, review_id)
    group by rule_name, review_id, verdict
)
select
    rule_name,
    (select count(*) from flagged f where f.rule_name = p.rule_name) as flagged_episodes,
    (select count(*) from flagged f anti join matches using (rule_name, mmsi_a, mmsi_b, start_time)
        where f.rule_name = p.rule_name) as unreviewed_episodes,
    count(*) filter (predicted and positive) as true_positives,
    count(*) filter (predicted and not positive) as false_positives,
    count(*) filter (not predicted and positive) as false_negatives,
    count(*) filter (not predicted and not positive) as true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) as precision_score,
    true_positives / nullif(true_positives + false_negatives, 0) as recall_score
from predictions p
group by rule_name
