-- Distinct chats per creation day, only days in the calendar.
with daily as (select cast(created_at_utc as date) as date_day, count(distinct conversation_id) as chat_count from chats group by 1)
select date_day, chat_count from calendar_days join daily using (date_day)
