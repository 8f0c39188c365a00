WITH facts AS (
    SELECT DISTINCT
        conversation_id, client_id, author_contact_id,
        epoch(date_trunc('second', last_closed_at_utc)) - epoch(date_trunc('second', created_at_utc)) AS handling
    FROM chats JOIN accounts USING (client_id)
    WHERE is_test_account IS DISTINCT FROM true
),
openings AS (
    SELECT conversation_id, arg_min(body, (created_at_utc, conversation_part_id)) AS body
    FROM chat_parts
    WHERE regexp_replace(lower(part_type), '^\s+|\s+$', '', 'g') = 'comment'
        AND regexp_replace(lower(author_type), '^\s+|\s+$', '', 'g') = 'user'
        AND regexp_matches(body, '[\pL\pM\pN]')
    GROUP BY conversation_id
)
SELECT
    lower(array_to_string(regexp_extract_all(body, '[\pL\pM\pN]+'), ' ')) AS question,
    count(*) AS chat_count,
    count(DISTINCT author_contact_id) AS contact_count,
    count(DISTINCT client_id) AS client_count,
    avg(handling)::DOUBLE AS avg_handling_time_seconds
FROM facts JOIN openings USING (conversation_id)
GROUP BY question
HAVING contact_count >= 2
