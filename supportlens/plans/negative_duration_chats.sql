-- Chats with a reply or close stamped before creation.
with c as (select distinct conversation_id, created_at_utc, first_closed_at_utc, last_closed_at_utc from chats),
replies as (select conversation_id, min(created_at_utc) as replied_at from chat_parts where is_first_agent_reply group by conversation_id),
d as (
    select conversation_id, date_diff('second', created_at_utc, replied_at) as seconds_to_first_reply,
           date_diff('second', created_at_utc, first_closed_at_utc) as seconds_to_first_close,
           date_diff('second', created_at_utc, last_closed_at_utc) as seconds_to_last_close
    from c left join replies using (conversation_id)
)
select * from d where seconds_to_first_reply < 0 or seconds_to_first_close < 0 or seconds_to_last_close < 0
