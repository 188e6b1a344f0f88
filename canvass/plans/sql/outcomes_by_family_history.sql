-- outcomes_by_family_history: reference result in DuckDB SQL over the survey tables.
SELECT CASE family_history WHEN 0 THEN 'No Family History' WHEN 1 THEN 'Family History' END AS family_history,
  avg(coping_struggles) AS mean_coping_struggles, avg(mood_swings) AS mean_mood_swings, avg(treatment) AS mean_treatment
FROM coded_responses WHERE family_history IS NOT NULL GROUP BY coded_responses.family_history
