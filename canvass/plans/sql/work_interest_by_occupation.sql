-- work_interest_by_occupation: reference result in DuckDB SQL over the survey tables.
SELECT occupation, (CAST(NULLIF(count_if(work_interest = 2), 0) AS DOUBLE) / NULLIF(CAST((count_if(work_interest = 2) + count_if(work_interest = 1) + count_if(work_interest = 3)) AS DOUBLE), 0) * 100) AS maybe_pct, (CAST(NULLIF(count_if(work_interest = 1), 0) AS DOUBLE) / NULLIF(CAST((count_if(work_interest = 2) + count_if(work_interest = 1) + count_if(work_interest = 3)) AS DOUBLE), 0) * 100) AS no_pct, (CAST(NULLIF(count_if(work_interest = 3), 0) AS DOUBLE) / NULLIF(CAST((count_if(work_interest = 2) + count_if(work_interest = 1) + count_if(work_interest = 3)) AS DOUBLE), 0) * 100) AS yes_pct FROM coded_responses WHERE occupation IS NOT NULL AND work_interest IS NOT NULL  GROUP BY occupation
