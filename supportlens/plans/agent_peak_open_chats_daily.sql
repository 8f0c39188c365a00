-- At every moment at which an agent's chats change, and at every midnight, count those open.
WITH held AS (
    SELECT DISTINCT conversation_id, agent_assignee_id, created_at_utc, coalesce(first_closed_at_utc, 'infinity') AS until_utc
    FROM chats JOIN accounts USING (client_id)
    WHERE is_test_account IS DISTINCT FROM true
      AND (first_closed_at_utc IS NULL OR first_closed_at_utc > created_at_utc)
),
moments AS (
    SELECT agent_assignee_id, created_at_utc AS at_utc FROM held
    UNION
    SELECT agent_assignee_id, date_day::TIMESTAMP FROM calendar_days, (SELECT DISTINCT agent_assignee_id FROM held)
),
counted AS (
    SELECT m.agent_assignee_id, m.at_utc, count(*) AS open_count
    FROM moments m JOIN held h
      ON h.agent_assignee_id IS NOT DISTINCT FROM m.agent_assignee_id
     AND h.created_at_utc <= m.at_utc AND m.at_utc < h.until_utc
    GROUP BY ALL
)
SELECT
    at_utc::DATE AS date_day,
    agent_assignee_id,
    max(open_count) AS peak_open_count,
    arg_max(at_utc, (open_count, -epoch_us(at_utc))) AS peak_at_utc
FROM counted
WHERE at_utc::DATE IN (SELECT date_day FROM calendar_days)
GROUP BY ALL
