WITH real_chats AS (
    SELECT DISTINCT conversation_id
    FROM chats JOIN accounts USING (client_id)
    WHERE is_test_account IS DISTINCT FROM true
),
messages AS (
    SELECT DISTINCT conversation_part_id, conversation_id, created_at_utc, author_id
    FROM chat_parts SEMI JOIN real_chats USING (conversation_id)
    WHERE regexp_replace(lower(author_type), '^\s+|\s+$', '', 'g') = 'admin' AND author_id IS NOT NULL
),
followed AS (
    SELECT
        *,
        lag(author_id) OVER w AS from_agent_id,
        lag(created_at_utc) OVER w AS before_utc
    FROM messages
    WINDOW w AS (PARTITION BY conversation_id ORDER BY created_at_utc, conversation_part_id)
)
SELECT
    from_agent_id,
    author_id AS to_agent_id,
    count(*) AS handover_count,
    count(DISTINCT conversation_id) AS chat_count,
    avg(epoch(date_trunc('second', created_at_utc)) - epoch(date_trunc('second', before_utc)))::DOUBLE AS avg_gap_seconds
FROM followed
WHERE from_agent_id <> author_id
GROUP BY ALL
