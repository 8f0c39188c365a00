-- Volume and first-response share per day, month, year and overall.
with real_chats as (
    select distinct conversation_id, client_id, agent_assignee_id, created_at_utc,
           was_conversation_outside_office_hours, rating, first_closed_at_utc, last_closed_at_utc
    from chats where client_id in (select client_id from accounts where is_test_account is distinct from true)
),
replies as (select conversation_id, min(created_at_utc) as replied_at from chat_parts where is_first_agent_reply group by conversation_id),
facts as (
    select r.*, cast(r.created_at_utc as date) as created_day,
           date_diff('second', r.created_at_utc, p.replied_at) as reply_s,
           date_diff('second', r.created_at_utc, r.last_closed_at_utc) as handling_s
    from real_chats r left join replies p using (conversation_id)
),
levels as (
    select 'day' as level, created_day as period_start, reply_s from facts
    union all select 'month', cast(date_trunc('month', created_day) as date), reply_s from facts
    union all select 'year', cast(date_trunc('year', created_day) as date), reply_s from facts
    union all select 'all', null, reply_s from facts
)
select level, period_start, count(*) as chat_count,
       count(*) filter (where reply_s <= 60) as answered_in_time_count,
       cast(count(*) filter (where reply_s <= 60) as double) / count(*) as chat_reachability
from levels group by 1, 2
