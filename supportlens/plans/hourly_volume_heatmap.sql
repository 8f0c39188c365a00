-- Real chats per ISO weekday and hour, all 168 cells.
with real_chats as (select distinct conversation_id, created_at_utc, was_conversation_outside_office_hours from chats where client_id in (select client_id from accounts where is_test_account is distinct from true)),
cells as (
    select isodow(created_at_utc) as day_of_week, hour(created_at_utc) as hour_of_day, count(*) as n,
           count(*) filter (where was_conversation_outside_office_hours) as o
    from real_chats group by 1, 2
),
grid as (select d as day_of_week, h as hour_of_day from range(1, 8) t(d), range(0, 24) u(h))
select day_of_week, hour_of_day, coalesce(n, 0) as chat_count, coalesce(o, 0) as outside_flag_count
from grid left join cells using (day_of_week, hour_of_day)
