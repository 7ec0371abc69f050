-- Each whole FIX message, with a map of the last value of each tag.
WITH fields AS (
    SELECT seq, session_id, direction, unnest(texts) AS text, generate_subscripts(texts, 1) AS place
    FROM (SELECT *, string_split(msg, chr(1))[:-2] AS texts FROM fix_log)
), numbered AS (
    SELECT
        *,
        split_part(text, '=', 1) AS tag,
        count(*) FILTER (text LIKE '10=%') OVER (PARTITION BY seq) AS whole_messages,
        1 + count(*) FILTER (text LIKE '10=%') OVER (
            PARTITION BY seq ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS msg_no
    FROM fields
), last_values AS (
    SELECT seq, msg_no, session_id, direction, tag, arg_max(text[length(tag) + 2:], place) AS value
    FROM numbered
    WHERE msg_no <= whole_messages
    GROUP BY ALL
)
SELECT seq, msg_no::INT AS msg_no, session_id, direction, map_from_entries(list((tag, value))) AS tags
FROM last_values
GROUP BY ALL
