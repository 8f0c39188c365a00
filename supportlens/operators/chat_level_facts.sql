-- One row per distinct chat with its earliest flagged reply and durations; no client filter.
with chats_once as (
    select distinct conversation_id, client_id, agent_assignee_id, created_at_utc,
           was_conversation_outside_office_hours, rating, first_closed_at_utc, last_closed_at_utc
    from chats
),
replies as (select conversation_id, min(created_at_utc) as replied_at from chat_parts where is_first_agent_reply group by conversation_id)
select conversation_id, client_id, agent_assignee_id, created_at_utc,
       cast(created_at_utc as date) as created_day, was_conversation_outside_office_hours, rating,
       replied_at as first_agent_replied_at_utc,
       date_diff('second', created_at_utc, replied_at) as seconds_to_first_reply,
       date_diff('second', created_at_utc, first_closed_at_utc) as seconds_to_first_close,
       date_diff('second', created_at_utc, last_closed_at_utc) as seconds_to_last_close
from chats_once left join replies using (conversation_id)
