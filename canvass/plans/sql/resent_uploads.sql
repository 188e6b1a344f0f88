-- resent_uploads: reference result in DuckDB SQL over the survey tables.
WITH u AS (SELECT upload_id, min(file_name) AS file_name, min(received_at) AS received_at, string_agg(line, chr(10) ORDER BY line_no) AS content, count(*) AS k FROM csv_lines GROUP BY upload_id)
SELECT file_name, CAST(count(*) AS BIGINT) AS uploads, CAST(count(DISTINCT (k, content)) AS BIGINT) AS distinct_contents, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM u GROUP BY file_name HAVING count(*) >= 2
