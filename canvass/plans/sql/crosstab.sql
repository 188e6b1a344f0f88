-- crosstab: reference result in DuckDB SQL over the survey tables.
SELECT country, CAST(count_if(treatment = 0) AS BIGINT) AS no_count, CAST(count_if(treatment = 1) AS BIGINT) AS yes_count FROM coded_responses WHERE country IS NOT NULL AND treatment IS NOT NULL GROUP BY country
