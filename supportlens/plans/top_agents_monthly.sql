-- The five agents with the most real chats per creation month.
with real_chats as (select distinct conversation_id, created_at_utc, agent_assignee_id from chats where client_id in (select client_id from accounts where is_test_account is distinct from true)),
per_agent as (
    select cast(date_trunc('month', cast(created_at_utc as date)) as date) as month_start, agent_assignee_id, count(*) as chat_count
    from real_chats where agent_assignee_id is not null group by 1, 2
),
ranked as (select *, row_number() over (partition by month_start order by chat_count desc, agent_assignee_id) as rank from per_agent)
select month_start, cast(rank as integer) as rank, agent_assignee_id, chat_count from ranked where rank <= 5
