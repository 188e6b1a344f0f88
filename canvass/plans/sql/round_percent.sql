-- round_percent: reference result in DuckDB SQL over the survey tables.
WITH c AS (SELECT country, (CAST(count_if(treatment = 1) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) * 100) AS yes_pct FROM coded_responses WHERE country IS NOT NULL AND treatment IS NOT NULL GROUP BY country)
SELECT country, yes_pct, (round_even(yes_pct * 100, 0) / 100) AS yes_pct_half_even, CAST(round(CAST(CAST(yes_pct AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS yes_pct_half_up FROM c
