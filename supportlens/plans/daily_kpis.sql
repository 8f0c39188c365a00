-- Corrected daily KPI mart, stated directly over the four sources.
with real_chats as (
    select distinct c.conversation_id, c.created_at_utc, c.was_conversation_outside_office_hours,
           c.rating, c.last_closed_at_utc
    from chats c
    where c.client_id in (select client_id from accounts where is_test_account is distinct from true)
),
replies as (
    select conversation_id, min(created_at_utc) as replied_at
    from chat_parts where is_first_agent_reply group by conversation_id
),
facts as (
    select cast(r.created_at_utc as date) as date_day,
           r.was_conversation_outside_office_hours as outside,
           r.rating,
           date_diff('second', r.created_at_utc, r.last_closed_at_utc) as handling,
           date_diff('second', r.created_at_utc, p.replied_at) as reply
    from real_chats r left join replies p using (conversation_id)
),
daily as (
    select date_day,
           count(*) as chat_count,
           count(*) filter (where outside) as outside_count,
           count(*) filter (where reply <= 60) as answered,
           avg(handling) as avg_handling,
           avg(rating) as avg_rating
    from facts group by date_day
)
select d.date_day,
       cast(coalesce(chat_count, 0) as bigint) as chat_count,
       cast(coalesce(outside_count, 0) as bigint) as chats_outside_business_hours_count,
       cast(coalesce(chat_count - outside_count, 0) as bigint) as chats_inside_business_hours_count,
       coalesce(cast(answered as double) / chat_count, 0) as chat_reachability,
       coalesce(avg_handling, 0) as chat_avg_handling_time_seconds,
       coalesce(avg_rating, 0) as chat_avg_rating
from calendar_days d left join daily using (date_day)
