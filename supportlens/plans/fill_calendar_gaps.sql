-- Real chats per calendar day, 0 on quiet days.
with real_chats as (select distinct conversation_id, created_at_utc from chats where client_id in (select client_id from accounts where is_test_account is distinct from true)),
daily as (select cast(created_at_utc as date) as date_day, count(*) as n from real_chats group by 1)
select d.date_day, coalesce(n, 0) as chat_count from calendar_days d left join daily using (date_day)
