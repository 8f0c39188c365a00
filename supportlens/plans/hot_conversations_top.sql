-- The twenty conversations with the most distinct parts.
with p as (select distinct conversation_part_id, conversation_id, created_at_utc from chat_parts),
per as (select conversation_id, count(*) as part_count, min(created_at_utc) as first_part_at_utc,
               max(created_at_utc) as last_part_at_utc from p group by 1),
ranked as (select *, row_number() over (order by part_count desc, conversation_id) as rank from per)
select cast(rank as integer) as rank, conversation_id, part_count, first_part_at_utc, last_part_at_utc
from ranked where rank <= 20
