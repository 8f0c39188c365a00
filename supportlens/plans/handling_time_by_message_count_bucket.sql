WITH messages AS (
    SELECT conversation_id, count(DISTINCT conversation_part_id) AS n, min(created_at_utc) FILTER (is_first_agent_reply) AS replied
    FROM chat_parts
    GROUP BY conversation_id
),
facts AS (
    SELECT DISTINCT
        conversation_id,
        CASE WHEN n IS NULL THEN 'none' WHEN n = 1 THEN '1' WHEN n <= 5 THEN '2-5' WHEN n <= 20 THEN '6-20' ELSE 'over 20' END AS bucket,
        epoch(date_trunc('second', replied)) - epoch(date_trunc('second', created_at_utc)) <= 60 AS in_time,
        epoch(date_trunc('second', last_closed_at_utc)) - epoch(date_trunc('second', created_at_utc)) AS handling
    FROM chats JOIN accounts USING (client_id) LEFT JOIN messages USING (conversation_id)
    WHERE is_test_account IS DISTINCT FROM true
)
SELECT
    bucket,
    count(conversation_id) AS chat_count,
    (count(*) FILTER (in_time))::DOUBLE / nullif(count(conversation_id), 0) AS chat_reachability,
    avg(handling)::DOUBLE AS chat_avg_handling_time_seconds
FROM (VALUES ('none'), ('1'), ('2-5'), ('6-20'), ('over 20')) AS b (bucket) LEFT JOIN facts USING (bucket)
GROUP BY bucket
