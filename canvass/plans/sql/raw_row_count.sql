-- raw_row_count: reference result in DuckDB SQL over the survey tables.
SELECT CAST(count(*) AS BIGINT) AS rows FROM survey_raw
