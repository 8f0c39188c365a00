-- Closed and reopened real chats per creation day.
with rc as (select distinct conversation_id, created_at_utc, first_closed_at_utc, last_closed_at_utc from chats where client_id in (select client_id from accounts where is_test_account is distinct from true))
select cast(created_at_utc as date) as date_day, count(first_closed_at_utc) as closed_chat_count,
       count(*) filter (where first_closed_at_utc is not null and last_closed_at_utc > first_closed_at_utc) as reopened_chat_count,
       cast(count(*) filter (where first_closed_at_utc is not null and last_closed_at_utc > first_closed_at_utc) as double)
           / nullif(count(first_closed_at_utc), 0) as reopen_rate
from rc group by 1
