-- Each receiver's messages by delay.
with messages as (
    select
        msg_id, coalesce(receiver, '') as receiver,
        (epoch_us(received_at) - epoch_us(event_time)) / 1e6 as delay,
        count(*) as copies
    from typed_rows
    where source = 'feed'
    group by all
)
select
    receiver,
    sum(copies)::bigint as deliveries,
    count(*) as messages,
    count(*) filter (delay is null) as undated,
    count(*) filter (delay < 0) as early,
    count(*) filter (delay between 0 and 600) as timely,
    count(*) filter (delay > 600) as late,
    (list(delay order by delay) filter (delay >= 0))[ceil((timely + late) / 2)::bigint]
        as median_delay_seconds,
    (list(delay order by delay) filter (delay >= 0))[ceil(95 * (timely + late) / 100)::bigint]
        as p95_delay_seconds
from messages
group by receiver
