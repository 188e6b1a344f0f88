-- treatment_by_coping: reference result in DuckDB SQL over the survey tables.
SELECT CASE coping_struggles WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' END AS coping_struggles, no_pct, yes_pct FROM (SELECT coping_struggles, (CAST(count_if(treatment = 0) AS DOUBLE) / NULLIF(CAST((count_if(treatment = 0) + count_if(treatment = 1)) AS DOUBLE), 0) * 100) AS no_pct, (CAST(count_if(treatment = 1) AS DOUBLE) / NULLIF(CAST((count_if(treatment = 0) + count_if(treatment = 1)) AS DOUBLE), 0) * 100) AS yes_pct FROM coded_responses WHERE coping_struggles IS NOT NULL AND treatment IS NOT NULL GROUP BY coping_struggles)
