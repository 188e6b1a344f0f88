-- gender_counts_by_occupation: reference result in DuckDB SQL over the survey tables.
WITH c AS (
  SELECT occupation, CAST(NULLIF(count_if(gender = 0), 0) AS BIGINT) AS female, CAST(NULLIF(count_if(gender IS NULL OR gender <> 0), 0) AS BIGINT) AS male
  FROM coded_responses GROUP BY occupation
)
SELECT occupation, female, male, female + male AS total,
  CAST(round(CAST(CAST((CAST(female AS DOUBLE) / NULLIF(CAST(female + male AS DOUBLE), 0) * 100) AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS female_pct, CAST(round(CAST(CAST((CAST(male AS DOUBLE) / NULLIF(CAST(female + male AS DOUBLE), 0) * 100) AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS male_pct FROM c
