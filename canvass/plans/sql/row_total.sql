-- row_total: reference result in DuckDB SQL over the survey tables.
WITH c AS (SELECT occupation, CAST(NULLIF(count_if(gender = 0), 0) AS BIGINT) AS female, CAST(NULLIF(count_if(gender = 1), 0) AS BIGINT) AS male
  FROM coded_responses WHERE occupation IS NOT NULL AND gender IS NOT NULL GROUP BY occupation)
SELECT occupation, female, male, coalesce(female, 0) + coalesce(male, 0) AS total_skip_nulls, female + male AS total_propagate FROM c
