-- The earlier outbound messages that each resend request asks for.
-- uses: fix_tags
WITH requests AS (
    SELECT *, try_cast(tags['7'] AS BIGINT) AS lowest, try_cast(tags['16'] AS BIGINT) AS highest
    FROM fix_tags
    WHERE direction = 0 AND tags['35'] = '2'
), sent AS (
    SELECT *, try_cast(tags['34'] AS BIGINT) AS msg_seq_num
    FROM fix_tags
    WHERE direction = 1
    QUALIFY row_number() OVER (PARTITION BY session_id, msg_seq_num ORDER BY seq, msg_no) = 1
)
SELECT
    r.seq AS request_seq, r.msg_no AS request_msg_no, session_id, msg_seq_num,
    (row_number() OVER (PARTITION BY r.seq, r.msg_no ORDER BY msg_seq_num))::INT AS place,
    s.seq, s.msg_no, s.tags['35'] AS msg_type
FROM requests r
JOIN sent s USING (session_id)
WHERE s.seq < r.seq AND msg_seq_num >= lowest AND (highest = 0 OR msg_seq_num <= highest)
