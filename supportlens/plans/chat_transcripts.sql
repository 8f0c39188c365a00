WITH real_chats AS (
    SELECT DISTINCT conversation_id
    FROM chats JOIN accounts USING (client_id)
    WHERE is_test_account IS DISTINCT FROM true
),
messages AS (
    SELECT DISTINCT conversation_part_id, conversation_id, created_at_utc, author_type, body
    FROM chat_parts SEMI JOIN real_chats USING (conversation_id)
    WHERE body IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY created_at_utc, conversation_part_id) AS number
    FROM messages
)
SELECT
    conversation_id,
    (number - 1) // 500 + 1 AS page_number,
    count(*) AS message_count,
    min(created_at_utc) AS first_message_at_utc,
    string_agg(
        strftime(created_at_utc, '%Y-%m-%d %H:%M:%S') || ' ' || coalesce(author_type, 'unknown') || ': ' || body, chr(10) ORDER BY number
    ) AS transcript
FROM numbered
GROUP BY ALL
