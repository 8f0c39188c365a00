-- Chats with two or more parts flagged as the first agent reply.
with p as (select distinct conversation_part_id, conversation_id, created_at_utc from chat_parts
           where is_first_agent_reply and conversation_id in (select conversation_id from chats))
select conversation_id, count(*) as flagged_part_count, min(created_at_utc) as earliest_flagged_at_utc,
       max(created_at_utc) as latest_flagged_at_utc
from p group by 1 having count(*) >= 2
