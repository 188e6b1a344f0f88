-- sort_by_metric: reference result in DuckDB SQL over the survey tables.
WITH c AS (SELECT country, avg(treatment) AS treatment_rate FROM coded_responses WHERE country IS NOT NULL GROUP BY country)
SELECT country, treatment_rate, CAST(row_number() OVER (ORDER BY treatment_rate DESC NULLS LAST, country) AS INTEGER) AS rank FROM c
