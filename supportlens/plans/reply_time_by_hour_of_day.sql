-- First-response share and nearest-rank median reply seconds per UTC creation hour and office-hours group.
with real_chats as (
    select distinct conversation_id, client_id, agent_assignee_id, created_at_utc,
           was_conversation_outside_office_hours, rating, first_closed_at_utc, last_closed_at_utc
    from chats where client_id in (select client_id from accounts where is_test_account is distinct from true)
),
replies as (select conversation_id, min(created_at_utc) as replied_at from chat_parts where is_first_agent_reply group by conversation_id),
facts as (
    select r.*, date_diff('second', r.created_at_utc, p.replied_at) as reply_s
    from real_chats r left join replies p using (conversation_id)
),
grouped as (
    select hour(created_at_utc) as hour_of_day,
           was_conversation_outside_office_hours is not distinct from true as outside_office_hours, reply_s
    from facts
),
ranked as (
    select hour_of_day, outside_office_hours, reply_s,
           row_number() over (partition by hour_of_day, outside_office_hours order by reply_s) as rn,
           count(*) over (partition by hour_of_day, outside_office_hours) as n
    from grouped where reply_s is not null
),
medians as (
    select hour_of_day, outside_office_hours, max(n) as answered_count,
           min(reply_s) filter (where rn >= ceil(0.5 * n)) as p50_seconds
    from ranked group by 1, 2
),
counts as (
    select hour_of_day, outside_office_hours, count(*) as chat_count,
           count(*) filter (where reply_s <= 60) as answered_in_time_count
    from grouped group by 1, 2
)
select c.hour_of_day, c.outside_office_hours, c.chat_count, c.answered_in_time_count,
       cast(c.answered_in_time_count as double) / c.chat_count as chat_reachability,
       coalesce(m.answered_count, 0) as answered_count, m.p50_seconds
from counts c left join medians m
  on c.hour_of_day is not distinct from m.hour_of_day and c.outside_office_hours = m.outside_office_hours
