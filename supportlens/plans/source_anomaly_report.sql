-- Counts of the known kinds of dirt, one row per check.
with c as (select distinct conversation_id, client_id, created_at_utc, first_closed_at_utc, last_closed_at_utc from chats),
p as (select distinct conversation_part_id, conversation_id, created_at_utc, is_first_agent_reply from chat_parts),
flagged as (select conversation_id, count(*) as n from p where is_first_agent_reply group by 1)
select 'repeated_chat_rows' as check_name, (select count(*) from chats) - (select count(*) from c) as row_count
union all select 'repeated_part_rows', (select count(*) from chat_parts) - (select count(*) from p)
union all select 'chats_without_parts', (select count(*) from c where conversation_id not in (select conversation_id from p))
union all select 'orphan_parts', (select count(*) from p where conversation_id not in (select conversation_id from c))
union all select 'chats_null_client', (select count(*) from c where client_id is null)
union all select 'chats_unknown_client', (select count(*) from c where client_id is not null and client_id not in (select client_id from accounts))
union all select 'chats_test_client', (select count(*) from c where client_id in (select client_id from accounts where is_test_account))
union all select 'chats_multiple_first_replies', (select count(*) from flagged where n >= 2 and conversation_id in (select conversation_id from c))
union all select 'chats_closed_before_created', (select count(*) from c where first_closed_at_utc < created_at_utc or last_closed_at_utc < created_at_utc)
union all select 'parts_before_chat', (select count(*) from p join c using (conversation_id) where p.created_at_utc < c.created_at_utc)
union all select 'chats_outside_calendar', (select count(*) from c where cast(created_at_utc as date) not in (select date_day from calendar_days))
union all select 'calendar_days_without_chats', (select count(*) from calendar_days where date_day not in (select cast(created_at_utc as date) from c))
