-- The state of each order after its submission and after each execution report.
-- uses: fix_tags
WITH steps AS (
    SELECT
        seq, msg_no, session_id,
        tags['11'] AS cl_ord_id, tags['35'] AS msg_type, tags['55'] AS symbol, tags['150'] AS exec_type,
        IF(
            msg_type = 'D', 'pending',
            MAP {'0': 'opened', '1': 'partial_fill', '2': 'filled', '4': 'cancelled', '8': 'rejected'}[exec_type]
        ) AS new_state,
        IF(new_state = 'rejected', ifnull(tags['58'], 'Unknown'), NULL) AS reject_reason
    FROM fix_tags
    WHERE cl_ord_id IS NOT NULL AND msg_type = IF(direction = 1, 'D', '8')
)
SELECT
    seq, msg_no, session_id, cl_ord_id, msg_type, symbol, exec_type,
    ifnull(last_value(new_state IGNORE NULLS) OVER one_order, 'unknown') AS state, reject_reason
FROM steps
WINDOW one_order AS (PARTITION BY session_id, cl_ord_id ORDER BY seq, msg_no)
