-- preview: reference result in DuckDB SQL over the survey tables.
SELECT CAST(row_number() OVER (ORDER BY submitted_at ASC NULLS LAST, gender ASC NULLS LAST, country ASC NULLS LAST, occupation ASC NULLS LAST, self_employed ASC NULLS LAST, family_history ASC NULLS LAST, treatment ASC NULLS LAST, days_indoors ASC NULLS LAST, growing_stress ASC NULLS LAST, changes_habits ASC NULLS LAST, mental_health_history ASC NULLS LAST, mood_swings ASC NULLS LAST, coping_struggles ASC NULLS LAST, work_interest ASC NULLS LAST, social_weakness ASC NULLS LAST, mental_health_interview ASC NULLS LAST, care_options ASC NULLS LAST, day_name ASC NULLS LAST, season ASC NULLS LAST) AS INTEGER) AS position, * FROM coded_responses ORDER BY submitted_at ASC NULLS LAST, gender ASC NULLS LAST, country ASC NULLS LAST, occupation ASC NULLS LAST, self_employed ASC NULLS LAST, family_history ASC NULLS LAST, treatment ASC NULLS LAST, days_indoors ASC NULLS LAST, growing_stress ASC NULLS LAST, changes_habits ASC NULLS LAST, mental_health_history ASC NULLS LAST, mood_swings ASC NULLS LAST, coping_struggles ASC NULLS LAST, work_interest ASC NULLS LAST, social_weakness ASC NULLS LAST, mental_health_interview ASC NULLS LAST, care_options ASC NULLS LAST, day_name ASC NULLS LAST, season ASC NULLS LAST LIMIT 5
