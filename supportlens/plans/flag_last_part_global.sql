-- The latest matched part of the whole table (ties: largest id).
select conversation_part_id, conversation_id, created_at_utc as part_created_at_utc
from chat_parts where conversation_id in (select conversation_id from chats)
order by created_at_utc desc nulls last, conversation_part_id desc limit 1
