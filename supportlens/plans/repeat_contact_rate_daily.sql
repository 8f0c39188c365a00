-- Share of real chats whose contact opened another real chat in the 168 hours before.
with rc as (select distinct conversation_id, author_contact_id, created_at_utc from chats where client_id in (select client_id from accounts where is_test_account is distinct from true) and author_contact_id is not null),
flagged as (
    select r.created_at_utc,
           exists (select 1 from rc e where e.author_contact_id = r.author_contact_id and e.created_at_utc < r.created_at_utc
                   and e.created_at_utc >= r.created_at_utc - interval 168 hours) as is_repeat
    from rc r
)
select cast(created_at_utc as date) as date_day, count(*) as chat_count, count(*) filter (where is_repeat) as repeat_count,
       cast(count(*) filter (where is_repeat) as double) / count(*) as repeat_rate
from flagged group by 1
