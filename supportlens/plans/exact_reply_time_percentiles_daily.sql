-- Nearest-rank median and 90th percentile of reply seconds per creation day.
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
ranked as (
    select created_day as date_day, reply_s,
           row_number() over (partition by created_day order by reply_s) as rn,
           count(*) over (partition by created_day) as n
    from facts where reply_s is not null
)
select date_day, max(n) as answered_count,
       min(reply_s) filter (where rn >= ceil(0.5 * n)) as p50_seconds,
       min(reply_s) filter (where rn >= ceil(0.9 * n)) as p90_seconds
from ranked group by 1
