-- Parts whose chat is missing.
select distinct conversation_part_id, conversation_id, created_at_utc from chat_parts
where conversation_id not in (select conversation_id from chats)
