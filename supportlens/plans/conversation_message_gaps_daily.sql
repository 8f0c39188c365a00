-- Per creation day, nearest-rank median and 90th percentile of each real chat's longest silence
-- between consecutive distinct messages, in whole seconds rounded down.
with p as (select distinct conversation_part_id, conversation_id, created_at_utc from chat_parts
           where conversation_id in (select conversation_id from chats)),
g as (select conversation_id,
             (epoch_us(created_at_utc) - epoch_us(lag(created_at_utc) over (partition by conversation_id order by created_at_utc, conversation_part_id))) / 1e6 as gap
      from p),
per_chat as (select conversation_id, cast(floor(max(gap)) as bigint) as longest from g group by 1 having count(*) >= 2),
real_chats as (
    select distinct conversation_id, cast(created_at_utc as date) as date_day
    from chats where client_id in (select client_id from accounts where is_test_account is distinct from true)
),
ranked as (
    select date_day, longest,
           row_number() over (partition by date_day order by longest) as rn,
           count(*) over (partition by date_day) as n
    from real_chats join per_chat using (conversation_id) where longest is not null
)
select date_day, max(n) as chat_count,
       min(longest) filter (where rn >= ceil(0.5 * n)) as p50_gap_seconds,
       min(longest) filter (where rn >= ceil(0.9 * n)) as p90_gap_seconds
from ranked group by 1
