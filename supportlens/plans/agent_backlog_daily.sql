-- Per agent and calendar day, checked chat by chat: real chats opened by the day's end and not yet
-- first-closed, with the day's new and first-closed chats; days where all three are 0 are left out.
with rc as (
    select distinct conversation_id, agent_assignee_id,
           cast(created_at_utc as date) as created_day, cast(first_closed_at_utc as date) as closed_day
    from chats
    where client_id in (select client_id from accounts where is_test_account is distinct from true)
      and created_at_utc is not null
)
select c.date_day, r.agent_assignee_id,
       count(*) filter (where r.created_day <= c.date_day and (r.closed_day is null or r.closed_day > c.date_day)) as backlog_count,
       count(*) filter (where r.created_day = c.date_day) as new_chat_count,
       count(*) filter (where r.closed_day = c.date_day) as closed_count
from calendar_days c join rc r
  on (r.created_day <= c.date_day and (r.closed_day is null or r.closed_day >= c.date_day))
     or r.created_day = c.date_day or r.closed_day = c.date_day
group by 1, 2
