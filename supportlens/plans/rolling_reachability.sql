-- Trailing 7- and 28-day first-response share for every calendar day.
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
daily as (select created_day, count(*) as n, count(*) filter (where reply_s <= 60) as a from facts group by 1),
win as (
    select d.date_day,
           coalesce(sum(n) filter (where x.created_day >= d.date_day - 6), 0) as chats_7d,
           coalesce(sum(a) filter (where x.created_day >= d.date_day - 6), 0) as answered_7d,
           coalesce(sum(n), 0) as chats_28d, coalesce(sum(a), 0) as answered_28d
    from calendar_days d left join daily x on x.created_day between d.date_day - 27 and d.date_day
    group by 1
)
select date_day, cast(chats_7d as bigint) as chats_7d, cast(answered_7d as bigint) as answered_7d,
       cast(answered_7d as double) / nullif(chats_7d, 0) as reachability_7d,
       cast(chats_28d as bigint) as chats_28d, cast(answered_28d as bigint) as answered_28d,
       cast(answered_28d as double) / nullif(chats_28d, 0) as reachability_28d
from win
