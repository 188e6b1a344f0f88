-- stress_by_self_employment: reference result in DuckDB SQL over the survey tables.
SELECT CASE self_employed WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' END AS self_employed, maybe_pct, no_pct, yes_pct FROM (SELECT self_employed, (CAST(NULLIF(count_if(growing_stress = 2), 0) AS DOUBLE) / NULLIF(CAST((count_if(growing_stress = 2) + count_if(growing_stress = 1) + count_if(growing_stress = 3)) AS DOUBLE), 0) * 100) AS maybe_pct, (CAST(NULLIF(count_if(growing_stress = 1), 0) AS DOUBLE) / NULLIF(CAST((count_if(growing_stress = 2) + count_if(growing_stress = 1) + count_if(growing_stress = 3)) AS DOUBLE), 0) * 100) AS no_pct, (CAST(NULLIF(count_if(growing_stress = 3), 0) AS DOUBLE) / NULLIF(CAST((count_if(growing_stress = 2) + count_if(growing_stress = 1) + count_if(growing_stress = 3)) AS DOUBLE), 0) * 100) AS yes_pct FROM coded_responses WHERE self_employed IS NOT NULL AND growing_stress IS NOT NULL  GROUP BY self_employed)
