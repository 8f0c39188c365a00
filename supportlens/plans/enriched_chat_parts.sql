-- The original message-level table with whole-table first/last flags.
with pairs as (
    select c.conversation_id, p.conversation_part_id, c.client_id, c.author_contact_id, c.agent_assignee_id,
           c.created_at_utc, c.is_currently_open, c.status_label, coalesce(c.rating, 0) as rating,
           c.was_conversation_outside_office_hours,
           p.created_at_utc as part_created_at_utc, p.updated_at_utc as part_updated_at_utc, p.part_type,
           p.is_first_agent_reply,
           case when p.is_first_agent_reply then p.created_at_utc end as first_agent_replied_at_utc,
           c.first_closed_at_utc, c.last_closed_at_utc
    from chats c join chat_parts p on p.conversation_id = c.conversation_id
)
select *,
       coalesce(date_diff('second', created_at_utc, first_agent_replied_at_utc), 0) as time_to_first_agent_reply_seconds,
       coalesce(date_diff('second', created_at_utc, first_closed_at_utc), 0) as time_to_first_close_seconds,
       coalesce(date_diff('second', created_at_utc, last_closed_at_utc), 0) as time_to_last_close_seconds,
       row_number() over (order by part_created_at_utc asc nulls last, conversation_part_id asc) = 1 as is_first_conversation_part,
       row_number() over (order by part_created_at_utc desc nulls last, conversation_part_id desc) = 1 as is_last_conversation_part
from pairs
