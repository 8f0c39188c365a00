-- Real chats per first-reply-time bucket with shares.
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
bucketed as (
    select case when reply_s is null then 'no_reply' when reply_s <= 0 then 'le_0' when reply_s <= 30 then '1_30'
                when reply_s <= 60 then '31_60' when reply_s <= 120 then '61_120' when reply_s <= 300 then '121_300'
                when reply_s <= 900 then '301_900' when reply_s <= 3600 then '901_3600' else 'gt_3600' end as bucket
    from facts
),
labels as (select unnest(['le_0','1_30','31_60','61_120','121_300','301_900','901_3600','gt_3600','no_reply']) as bucket),
counts as (select bucket, count(*) as n from bucketed group by 1)
select bucket, coalesce(n, 0) as chat_count, cast(coalesce(n, 0) as double) / (select count(*) from facts) as share
from labels left join counts using (bucket)
