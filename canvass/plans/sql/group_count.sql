-- group_count: reference result in DuckDB SQL over the survey tables.
SELECT country, mental_health_history, CAST(count(*) AS BIGINT) AS n FROM coded_responses WHERE country IS NOT NULL AND mental_health_history IS NOT NULL GROUP BY ALL
