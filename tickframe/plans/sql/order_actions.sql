-- What happened to which order on each usable order-log line.
-- uses: log_fields
SELECT
    source_file,
    line_no,
    IF(regexp_full_match(fields[2], '\s*[+-]?\d+\s*'), try_cast(fields[2] AS BIGINT), NULL) AS orderid,
    ts,
    nullif(fields[6], '') AS action,
    IF(isfinite(try_cast(fields[5] AS DOUBLE)), try_cast(fields[5] AS DOUBLE), NULL) AS fillqty
FROM log_fields
WHERE reason IS NULL
