-- treatment_by_interest_history: reference result in DuckDB SQL over the survey tables.
WITH g AS (
  SELECT (CASE WHEN work_interest = 1 THEN 'No Interest' WHEN work_interest = 2 THEN 'Maybe Interest' ELSE 'Interest' END || ' & ' || CASE WHEN family_history = 1 THEN 'Family History' ELSE 'No Family History' END) AS interaction, avg(treatment) AS mean, stddev_samp(treatment) / sqrt(count(treatment)) AS sem
  FROM coded_responses GROUP BY 1
)
SELECT interaction, mean, sem, 1.96 * sem AS margin, CAST(row_number() OVER (ORDER BY mean DESC NULLS LAST, interaction) AS INTEGER) AS rank FROM g
