-- Each chat's first and last distinct part, ties by part id.
with parts as (
    select distinct conversation_id, conversation_part_id, created_at_utc
    from chat_parts where conversation_id in (select conversation_id from chats)
)
select conversation_id, conversation_part_id, created_at_utc as part_created_at_utc,
       row_number() over (partition by conversation_id order by created_at_utc asc nulls last, conversation_part_id asc) = 1 as is_first_part,
       row_number() over (partition by conversation_id order by created_at_utc desc nulls last, conversation_part_id desc) = 1 as is_last_part
from parts
