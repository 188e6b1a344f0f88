-- row_percent: reference result in DuckDB SQL over the survey tables.
WITH c AS (SELECT country, mood_swings, count(*) AS n FROM coded_responses WHERE country IS NOT NULL AND mood_swings IS NOT NULL GROUP BY ALL)
SELECT country, mood_swings, CAST(n AS BIGINT) AS n, (CAST(n AS DOUBLE) / NULLIF(CAST(sum(n) OVER (PARTITION BY country) AS DOUBLE), 0) * 100) AS pct FROM c
