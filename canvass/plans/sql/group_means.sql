-- group_means: reference result in DuckDB SQL over the survey tables.
SELECT country, avg(treatment) AS mean_treatment, avg(growing_stress) AS mean_growing_stress, avg(mood_swings) AS mean_mood_swings, avg(coping_struggles) AS mean_coping_struggles FROM coded_responses WHERE country IS NOT NULL GROUP BY country
