-- Real chats per calendar ISO week against the week before.
with real_chats as (select distinct conversation_id, created_at_utc from chats where client_id in (select client_id from accounts where is_test_account is distinct from true)),
weekly as (select d.iso_week, count(*) as n from real_chats r join calendar_days d on d.date_day = cast(r.created_at_utc as date) group by 1),
weeks as (select w.iso_week, coalesce(n, 0) as chat_count from (select distinct iso_week from calendar_days) w left join weekly using (iso_week)),
lagged as (select iso_week, chat_count, lag(chat_count) over (order by iso_week) as previous_chat_count from weeks)
select iso_week, chat_count, previous_chat_count, chat_count - previous_chat_count as change,
       cast(chat_count - previous_chat_count as double) / nullif(previous_chat_count, 0) as pct_change
from lagged
