-- The as-written and corrected daily marts lined up by day; see daily_kpis_as_written.sql and daily_kpis.sql.
with a as (
    {daily_kpis_as_written}
),
i as (
    {daily_kpis}
)
select coalesce(a.date_day, i.date_day) as date_day,
       a.chat_count as chat_count_as_written, i.chat_count as chat_count_intended,
       a.chats_outside_business_hours_count as outside_as_written,
       i.chats_outside_business_hours_count as outside_intended,
       a.chats_inside_business_hours_count as inside_as_written,
       i.chats_inside_business_hours_count as inside_intended,
       a.chat_reachability as reachability_as_written, i.chat_reachability as reachability_intended,
       a.chat_avg_handling_time_seconds as handling_as_written,
       i.chat_avg_handling_time_seconds as handling_intended,
       a.chat_avg_rating as rating_as_written, i.chat_avg_rating as rating_intended,
       (a.date_day is null or i.date_day is null
        or a.chat_count is distinct from i.chat_count
        or a.chats_outside_business_hours_count is distinct from i.chats_outside_business_hours_count
        or a.chats_inside_business_hours_count is distinct from i.chats_inside_business_hours_count
        or a.chat_reachability is distinct from i.chat_reachability
        or a.chat_avg_handling_time_seconds is distinct from i.chat_avg_handling_time_seconds
        or a.chat_avg_rating is distinct from i.chat_avg_rating) as differs
from a full outer join i on a.date_day = i.date_day
