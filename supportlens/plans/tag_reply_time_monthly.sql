-- Real chats, first-response share and mean handling time per creation month and folded tag.
with real_chats as (
    select distinct conversation_id, created_at_utc, last_closed_at_utc, tags
    from chats where client_id in (select client_id from accounts where is_test_account is distinct from true)
),
replies as (select conversation_id, min(created_at_utc) as replied_at from chat_parts where is_first_agent_reply group by conversation_id),
facts as (
    select r.*, date_diff('second', r.created_at_utc, p.replied_at) as reply_s,
           date_diff('second', r.created_at_utc, r.last_closed_at_utc) as handling_s
    from real_chats r left join replies p using (conversation_id)
),
tagged as (
    select distinct conversation_id, cast(date_trunc('month', cast(created_at_utc as date)) as date) as month_start,
           lower(regexp_replace(t, '^\s+|\s+$', '', 'g')) as tag, reply_s, handling_s
    from (select *, unnest(tags) as t from facts)
)
select month_start, tag, count(*) as chat_count,
       count(*) filter (where reply_s <= 60) as answered_in_time_count,
       cast(count(*) filter (where reply_s <= 60) as double) / count(*) as chat_reachability,
       avg(handling_s) as chat_avg_handling_time_seconds
from tagged where tag is not null and tag <> '' group by 1, 2
