-- Real chats per creation day, split by the outside-hours flag.
with real_chats as (select distinct conversation_id, created_at_utc, was_conversation_outside_office_hours from chats where client_id in (select client_id from accounts where is_test_account is distinct from true))
select cast(created_at_utc as date) as date_day, count(*) as chat_count,
       count(*) filter (where was_conversation_outside_office_hours) as chats_outside_business_hours_count,
       count(*) - count(*) filter (where was_conversation_outside_office_hours) as chats_inside_business_hours_count
from real_chats group by 1
