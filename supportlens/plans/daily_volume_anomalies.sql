WITH real_chats AS (
    SELECT DISTINCT conversation_id, source_channel, created_at_utc::DATE AS day
    FROM chats JOIN accounts USING (client_id)
    WHERE is_test_account IS DISTINCT FROM true
),
counts AS (
    SELECT date_day, channels.source_channel, count(conversation_id) AS chat_count
    FROM calendar_days CROSS JOIN (SELECT DISTINCT source_channel FROM real_chats) channels
    LEFT JOIN real_chats r ON r.day = date_day AND r.source_channel IS NOT DISTINCT FROM channels.source_channel
    GROUP BY ALL
),
past AS (
    SELECT c.date_day, c.source_channel, c.chat_count, list(p.chat_count) AS past
    FROM counts c LEFT JOIN counts p
      ON p.source_channel IS NOT DISTINCT FROM c.source_channel
     AND c.date_day - p.date_day IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL
),
expected AS (
    SELECT *, CASE WHEN len(past) = 8 THEN list_median(past)::DOUBLE END AS expected_count FROM past
),
deviation AS (
    SELECT *, list_median([abs(n - expected_count) FOR n IN past])::DOUBLE AS d FROM expected
)
SELECT
    date_day,
    source_channel,
    chat_count,
    expected_count,
    CASE WHEN expected_count IS NOT NULL THEN d END AS usual_deviation,
    CASE WHEN expected_count IS NOT NULL
         THEN abs(chat_count - expected_count) > 4 * greatest(1, d, sqrt(expected_count)) END AS is_anomaly
FROM deviation
