-- Contacts with real chats per day, first-time and returning.
with rc as (select distinct conversation_id, author_contact_id, created_at_utc from chats where client_id in (select client_id from accounts where is_test_account is distinct from true) and author_contact_id is not null),
cd as (select distinct cast(created_at_utc as date) as date_day, author_contact_id from rc),
firsts as (select author_contact_id, min(date_day) as first_day from cd group by 1)
select date_day, count(*) as contact_count, count(*) filter (where date_day = first_day) as new_contact_count,
       count(*) filter (where date_day <> first_day) as returning_contact_count
from cd join firsts using (author_contact_id) group by 1
