WITH real_chats AS (
    SELECT DISTINCT conversation_id, source_channel, created_at_utc, first_closed_at_utc
    FROM chats JOIN accounts USING (client_id)
    WHERE is_test_account IS DISTINCT FROM true
),
times AS (
    SELECT
        source_channel,
        first_closed_at_utc IS NOT NULL AS closed,
        greatest(0, epoch(date_trunc('second', coalesce(first_closed_at_utc, (SELECT max(updated_at_utc) FROM chats))))
                    - epoch(date_trunc('second', created_at_utc)))::BIGINT AS seconds_open
    FROM real_chats
),
counts AS (
    SELECT source_channel, seconds_open, count(*) AS n, count(*) FILTER (closed) AS closed_count FROM times GROUP BY ALL
),
at_risk AS (
    SELECT *, sum(n) OVER (PARTITION BY source_channel ORDER BY seconds_open DESC)::BIGINT AS at_risk_count FROM counts
)
SELECT
    source_channel,
    seconds_open,
    at_risk_count,
    closed_count,
    product(1 - closed_count / at_risk_count) OVER (PARTITION BY source_channel ORDER BY seconds_open) AS still_open_share
FROM at_risk
WHERE closed_count > 0
