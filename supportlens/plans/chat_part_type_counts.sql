-- Distinct parts per chat by normalised type.
with p as (select distinct conversation_part_id, conversation_id, lower(regexp_replace(part_type, '^\s+|\s+$', '', 'g')) as t
           from chat_parts where conversation_id in (select conversation_id from chats)),
per as (
    select conversation_id, count(*) as part_count, count(*) filter (where t = 'comment') as comment_count,
           count(*) filter (where t = 'note') as note_count, count(*) filter (where t = 'assignment') as assignment_count,
           count(*) filter (where t = 'close') as close_count,
           count(*) filter (where t is null or t not in ('comment', 'note', 'assignment', 'close')) as other_count
    from p group by 1
)
select c.conversation_id, coalesce(part_count, 0) as part_count, coalesce(comment_count, 0) as comment_count,
       coalesce(note_count, 0) as note_count, coalesce(assignment_count, 0) as assignment_count,
       coalesce(close_count, 0) as close_count, coalesce(other_count, 0) as other_count
from (select distinct conversation_id from chats) c left join per using (conversation_id)
