-- confidence_margin: reference result in DuckDB SQL over the survey tables.
WITH c AS (SELECT country, avg(treatment) AS mean, stddev_samp(treatment) / sqrt(count(treatment)) AS sem FROM coded_responses WHERE country IS NOT NULL GROUP BY country)
SELECT country, mean, sem, 1.96 * sem AS margin_95, sem AS margin_1 FROM c
