-- gender_by_occupation: reference result in DuckDB SQL over the survey tables.
SELECT occupation, (CAST(NULLIF(count_if(gender = 0), 0) AS DOUBLE) / NULLIF(CAST((count_if(gender = 0) + count_if(gender = 1)) AS DOUBLE), 0) * 100) AS female_pct, (CAST(NULLIF(count_if(gender = 1), 0) AS DOUBLE) / NULLIF(CAST((count_if(gender = 0) + count_if(gender = 1)) AS DOUBLE), 0) * 100) AS male_pct FROM coded_responses WHERE occupation IS NOT NULL AND gender IS NOT NULL  GROUP BY occupation
