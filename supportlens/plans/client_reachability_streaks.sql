WITH replies AS (
    SELECT conversation_id, min(created_at_utc) AS replied_at_utc
    FROM chat_parts WHERE is_first_agent_reply GROUP BY 1
),
real_chats AS (
    SELECT DISTINCT conversation_id, client_id, created_at_utc, replied_at_utc
    FROM chats JOIN accounts USING (client_id) LEFT JOIN replies USING (conversation_id)
    WHERE is_test_account IS DISTINCT FROM true
),
poor AS (
    SELECT client_id, created_at_utc::DATE AS day
    FROM real_chats
    GROUP BY ALL
    HAVING 5 * count(*) FILTER (
        epoch(date_trunc('second', replied_at_utc)) - epoch(date_trunc('second', created_at_utc)) <= 60
    ) < 4 * count(*)
),
-- A run starts on a poor day without a poor day before it and ends before the next day that isn't poor.
starts AS (
    SELECT * FROM poor a WHERE NOT EXISTS (SELECT 1 FROM poor b WHERE b.client_id = a.client_id AND b.day = a.day - 1)
),
ends AS (
    SELECT * FROM poor a WHERE NOT EXISTS (SELECT 1 FROM poor b WHERE b.client_id = a.client_id AND b.day = a.day + 1)
),
runs AS (
    SELECT s.client_id, s.day AS first_day, min(e.day) AS last_day
    FROM starts s JOIN ends e ON e.client_id = s.client_id AND e.day >= s.day
    GROUP BY ALL
)
SELECT client_id, (last_day - first_day + 1)::BIGINT AS streak_days, first_day, last_day
FROM runs
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY last_day - first_day DESC, first_day) = 1
