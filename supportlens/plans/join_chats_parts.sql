-- Chat rows x part rows with equal conversation_id, rows as stored.
select c.conversation_id, p.conversation_part_id, c.created_at_utc, p.created_at_utc as part_created_at_utc
from chats c join chat_parts p on p.conversation_id = c.conversation_id
