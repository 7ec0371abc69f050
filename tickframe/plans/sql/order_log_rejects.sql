-- The order-log lines that cannot be loaded.
-- uses: log_fields
SELECT source_file, line_no, reason, len(fields)::INT AS field_count, text AS line
FROM log_fields
WHERE reason IS NOT NULL
