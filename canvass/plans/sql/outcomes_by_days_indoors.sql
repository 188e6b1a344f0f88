-- outcomes_by_days_indoors: reference result in DuckDB SQL over the survey tables.
WITH lng AS (
SELECT days_indoors, 'growing_stress' AS outcome, growing_stress AS v FROM coded_responses WHERE days_indoors IS NOT NULL
UNION ALL SELECT days_indoors, 'treatment' AS outcome, treatment AS v FROM coded_responses WHERE days_indoors IS NOT NULL
UNION ALL SELECT days_indoors, 'mental_health_history' AS outcome, mental_health_history AS v FROM coded_responses WHERE days_indoors IS NOT NULL
UNION ALL SELECT days_indoors, 'mood_swings' AS outcome, mood_swings AS v FROM coded_responses WHERE days_indoors IS NOT NULL
UNION ALL SELECT days_indoors, 'coping_struggles' AS outcome, coping_struggles AS v FROM coded_responses WHERE days_indoors IS NOT NULL
),
s AS (SELECT days_indoors, outcome, avg(v) AS mean, stddev_samp(v) AS std, count(v) AS n FROM lng GROUP BY ALL),
k AS (SELECT count(DISTINCT days_indoors) AS levels FROM s)
SELECT (SELECT min(label) FROM codebook cb WHERE cb.column_name = 'days_indoors' AND cb.code = s.days_indoors) AS days_indoors,
  outcome, mean, std, std / sqrt(n) AS sem, std / sqrt((SELECT levels FROM k)) AS sem_by_groups FROM s
