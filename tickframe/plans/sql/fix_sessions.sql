-- Per session and pair of parties, the numbers from which a restarted client carries on.
-- uses: fix_tags
WITH headed AS (
    SELECT
        seq, msg_no, session_id, direction, try_cast(tags['34'] AS BIGINT) AS number,
        tags[IF(direction = 1, '49', '56')] AS sender_comp_id, tags[IF(direction = 1, '56', '49')] AS target_comp_id
    FROM fix_tags
)
SELECT
    session_id, sender_comp_id, target_comp_id,
    ifnull(last(number ORDER BY seq, msg_no) FILTER (direction = 1), 0) AS outbound_seq_no,
    ifnull(last(number ORDER BY seq, msg_no) FILTER (direction = 0), 0) + 1 AS next_expected_seq_no,
    count(*) FILTER (direction = 1) AS outbound_messages, count(*) FILTER (direction = 0) AS inbound_messages
FROM headed
WHERE number IS NOT NULL AND sender_comp_id IS NOT NULL AND target_comp_id IS NOT NULL
GROUP BY ALL
