-- history_by_country: reference result in DuckDB SQL over the survey tables.
WITH c AS (
  SELECT country, CAST(count_if(mental_health_history = 1) AS BIGINT) AS no_count, CAST(count_if(mental_health_history = 2) AS BIGINT) AS maybe_count,
    CAST(count_if(mental_health_history = 3) AS BIGINT) AS yes_count
  FROM coded_responses WHERE country IS NOT NULL AND mental_health_history IS NOT NULL GROUP BY country
)
SELECT country, no_count, maybe_count, yes_count, no_count + maybe_count + yes_count AS total,
  (round_even((CAST(no_count AS DOUBLE) / NULLIF(CAST(no_count + maybe_count + yes_count AS DOUBLE), 0) * 100) * 100, 0) / 100) AS no_pct,
  (round_even((CAST(maybe_count AS DOUBLE) / NULLIF(CAST(no_count + maybe_count + yes_count AS DOUBLE), 0) * 100) * 100, 0) / 100) AS maybe_pct,
  (round_even((CAST(yes_count AS DOUBLE) / NULLIF(CAST(no_count + maybe_count + yes_count AS DOUBLE), 0) * 100) * 100, 0) / 100) AS yes_pct
FROM c
