-- Longest silence between consecutive distinct parts of a chat.
with p as (select distinct conversation_part_id, conversation_id, created_at_utc from chat_parts
           where conversation_id in (select conversation_id from chats)),
g as (select conversation_id, created_at_utc,
             (epoch_us(created_at_utc) - epoch_us(lag(created_at_utc) over (partition by conversation_id order by created_at_utc, conversation_part_id))) / 1e6 as gap
      from p)
select conversation_id, count(*) as part_count, max(gap) as max_gap_seconds, max(created_at_utc) as last_part_at_utc
from g group by 1 having count(*) >= 2
