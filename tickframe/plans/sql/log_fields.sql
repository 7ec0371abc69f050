-- Each order-log line split into fields, with its time and the reason why it cannot be loaded.
WITH split AS (
    SELECT
        source_file,
        line_no,
        replace(line, chr(0), '') AS text,
        [
            IF(field[1] = '"', replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), field)
            FOR field IN regexp_extract_all(',' || text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1) IF text <> ''
        ] AS fields,
        IF(
            regexp_full_match(fields[1], '(\d{4}-\d\d-\d\d |\d{8}T)\d\d:\d\d:\d\d\.\d{1,6}'),
            try_strptime(fields[1], ['%Y-%m-%d %H:%M:%S.%f', '%Y%m%dT%H:%M:%S.%f']),
            NULL
        ) AS ts
    FROM order_log_lines
    WHERE regexp_matches(source_file, '(^|/)om\.log$|om\.csv$')
)
SELECT
    *,
    CASE
        WHEN contains(text, 'reject') THEN 'reject'
        WHEN fields[2] = 'orderid' THEN 'header'
        WHEN len(fields) NOT BETWEEN 13 AND 16 THEN 'field_count'
        WHEN ts IS NULL THEN 'bad_time'
    END AS reason
FROM split
