-- The original daily rollup over chat x part pairs, defects included.
with pairs as (
    select c.created_at_utc, c.rating, c.last_closed_at_utc
    from chats c
    join chat_parts p on p.conversation_id = c.conversation_id
    join accounts a on a.client_id = c.client_id
    where a.is_test_account = false
)
select cast(created_at_utc as date) as date_day, count(*) as chat_count,
       count(*) as chats_outside_business_hours_count, cast(0 as bigint) as chats_inside_business_hours_count,
       count(*) as chat_first_response_60_sec_count, 1.0::double as chat_reachability,
       avg(coalesce(date_diff('second', created_at_utc, last_closed_at_utc), 0)) as chat_avg_handling_time_seconds,
       avg(coalesce(rating, 0)) as chat_avg_rating
from pairs group by 1
