-- Corrected KPIs per calendar month_start, every period present.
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
placed as (select f.*, d.month_start from facts f join calendar_days d on d.date_day = f.created_day),
agg as (
    select month_start, count(*) as chat_count,
           count(*) filter (where was_conversation_outside_office_hours) as outside_n,
           count(*) filter (where reply_s <= 60) as answered,
           avg(handling_s) as avg_handling, avg(rating) as avg_rating
    from placed group by 1
)
select p.month_start, coalesce(chat_count, 0) as chat_count,
       coalesce(outside_n, 0) as chats_outside_business_hours_count,
       coalesce(chat_count - outside_n, 0) as chats_inside_business_hours_count,
       coalesce(cast(answered as double) / chat_count, 0) as chat_reachability,
       coalesce(avg_handling, 0) as chat_avg_handling_time_seconds,
       coalesce(avg_rating, 0) as chat_avg_rating
from (select distinct month_start from calendar_days) p left join agg using (month_start)
