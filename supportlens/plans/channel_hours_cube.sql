-- Volume and first-response share over the cube of channel and office-hours group.
with real_chats as (
    select distinct conversation_id, client_id, agent_assignee_id, created_at_utc,
           was_conversation_outside_office_hours, rating, first_closed_at_utc, last_closed_at_utc, source_channel
    from chats where client_id in (select client_id from accounts where is_test_account is distinct from true)
),
replies as (select conversation_id, min(created_at_utc) as replied_at from chat_parts where is_first_agent_reply group by conversation_id),
facts as (
    select r.*, cast(r.created_at_utc as date) as created_day,
           date_diff('second', r.created_at_utc, p.replied_at) as reply_s,
           date_diff('second', r.created_at_utc, r.last_closed_at_utc) as handling_s
    from real_chats r left join replies p using (conversation_id)
),
grouped as (
    select source_channel,
           case when was_conversation_outside_office_hours then 'outside' else 'inside' end as hours_group,
           reply_s
    from facts
)
select source_channel, hours_group,
       grouping(source_channel) = 1 as channel_total, grouping(hours_group) = 1 as hours_total,
       count(*) as chat_count,
       count(*) filter (where reply_s <= 60) as answered_in_time_count,
       cast(count(*) filter (where reply_s <= 60) as double) / count(*) as chat_reachability
from grouped group by cube (source_channel, hours_group)
