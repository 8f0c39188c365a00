WITH real_chats AS (
    SELECT DISTINCT conversation_id
    FROM chats JOIN accounts USING (client_id)
    WHERE is_test_account IS DISTINCT FROM true
),
messages AS (
    SELECT DISTINCT
        conversation_part_id, conversation_id, created_at_utc, author_id,
        regexp_replace(lower(author_type), '^\s+|\s+$', '', 'g') = 'admin' AS by_agent
    FROM chat_parts SEMI JOIN real_chats USING (conversation_id)
    WHERE regexp_replace(lower(part_type), '^\s+|\s+$', '', 'g') = 'comment'
        AND regexp_replace(lower(author_type), '^\s+|\s+$', '', 'g') IN ('user', 'admin')
),
rounds AS (
    -- Messages up to and including an answer have the same number of answers after them.
    SELECT *, count(*) FILTER (by_agent) OVER (
        PARTITION BY conversation_id ORDER BY created_at_utc DESC, conversation_part_id DESC
    ) AS answers_left
    FROM messages
),
waits AS (
    SELECT
        min(created_at_utc) FILTER (NOT by_agent) AS since,
        max(created_at_utc) FILTER (by_agent) AS answered,
        any_value(author_id) FILTER (by_agent) AS agent_id
    FROM rounds
    GROUP BY conversation_id, answers_left
    HAVING since IS NOT NULL AND answered IS NOT NULL
),
timed AS (
    SELECT
        date_trunc('month', since)::DATE AS month_start, agent_id,
        (epoch(date_trunc('second', answered)) - epoch(date_trunc('second', since)))::BIGINT AS seconds
    FROM waits
)
SELECT
    month_start, agent_id, count(*) AS wait_count,
    quantile_disc(seconds, 0.5) AS p50_seconds, quantile_disc(seconds, 0.9) AS p90_seconds
FROM timed
GROUP BY ALL
