-- monthly_treatment_trend: reference result in DuckDB SQL over the survey tables.
SELECT CAST(date_trunc('month', submitted_at) AS DATE) AS month, CAST(count(*) AS BIGINT) AS responses,
  CAST(count_if(treatment = 1) AS BIGINT) AS treated, avg(treatment) AS treatment_rate
FROM coded_responses WHERE submitted_at IS NOT NULL GROUP BY 1
