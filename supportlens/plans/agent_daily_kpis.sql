-- Corrected KPIs per creation day and assigned agent.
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
)
select created_day as date_day, agent_assignee_id, count(*) as chat_count,
       count(*) filter (where reply_s <= 60) as answered_in_time_count,
       cast(count(*) filter (where reply_s <= 60) as double) / count(*) as chat_reachability,
       avg(handling_s) as chat_avg_handling_time_seconds,
       avg(rating) as chat_avg_rating
from facts group by 1, 2
