-- Real chats, rated chats and mean rating per first-reply-time bucket and inbound channel.
with real_chats as (
    select distinct conversation_id, client_id, created_at_utc, rating, source_channel
    from chats where client_id in (select client_id from accounts where is_test_account is distinct from true)
),
replies as (select conversation_id, min(created_at_utc) as replied_at from chat_parts where is_first_agent_reply group by conversation_id),
facts as (
    select r.*, date_diff('second', r.created_at_utc, p.replied_at) as reply_s
    from real_chats r left join replies p using (conversation_id)
)
select case when reply_s is null then 'no_reply' when reply_s <= 0 then 'le_0' when reply_s <= 30 then '1_30'
            when reply_s <= 60 then '31_60' when reply_s <= 120 then '61_120' when reply_s <= 300 then '121_300'
            when reply_s <= 900 then '301_900' when reply_s <= 3600 then '901_3600' else 'gt_3600' end as reply_bucket,
       source_channel, count(*) as chat_count, count(rating) as rated_chat_count, avg(rating) as chat_avg_rating
from facts group by 1, 2
