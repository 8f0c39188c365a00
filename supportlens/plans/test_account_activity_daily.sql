-- Distinct chats of test accounts per creation day and account.
with tc as (select distinct conversation_id, client_id, created_at_utc from chats
            where client_id in (select client_id from accounts where is_test_account))
select cast(created_at_utc as date) as date_day, client_id, count(*) as chat_count from tc group by 1, 2
