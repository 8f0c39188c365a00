-- Real chats opened by the end of each calendar day and not yet first-closed.
with rc as (select distinct conversation_id, created_at_utc, first_closed_at_utc from chats where client_id in (select client_id from accounts where is_test_account is distinct from true)),
ends as (select date_day, cast(date_day + 1 as timestamp) as e from calendar_days)
select date_day,
       (select count(*) from rc where created_at_utc < e and (first_closed_at_utc is null or first_closed_at_utc >= e)) as backlog_count,
       (select count(*) from rc where cast(created_at_utc as date) = date_day) as new_chat_count,
       (select count(*) from rc where cast(first_closed_at_utc as date) = date_day) as closed_count
from ends
