-- treatment_by_country: reference result in DuckDB SQL over the survey tables.
SELECT country, (CAST(count_if(treatment = 0) AS DOUBLE) / NULLIF(CAST((count_if(treatment = 0) + count_if(treatment = 1)) AS DOUBLE), 0) * 100) AS no_pct, (CAST(count_if(treatment = 1) AS DOUBLE) / NULLIF(CAST((count_if(treatment = 0) + count_if(treatment = 1)) AS DOUBLE), 0) * 100) AS yes_pct FROM coded_responses WHERE country IS NOT NULL AND treatment IS NOT NULL GROUP BY country
