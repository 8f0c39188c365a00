-- Chats with no message at all.
select distinct conversation_id, client_id, created_at_utc from chats
where conversation_id not in (select conversation_id from chat_parts)
