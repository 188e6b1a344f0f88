-- decode_labels: reference result in DuckDB SQL over the survey tables.
SELECT t.submitted_at, (SELECT min(cb.label) FROM codebook cb WHERE cb.column_name = 'gender' AND cb.code = t.gender) AS gender, t.country, t.occupation, (SELECT min(cb.label) FROM codebook cb WHERE cb.column_name = 'self_employed' AND cb.code = t.self_employed) AS self_employed, (SELECT min(cb.label) FROM codebook cb WHERE cb.column_name = 'family_history' AND cb.code = t.family_history) AS family_history, (SELECT min(cb.label) FROM codebook cb WHERE cb.column_name = 'treatment' AND cb.code = t.treatment) AS treatment, (SELECT min(cb.label) FROM codebook cb WHERE cb.column_name = 'days_indoors' AND cb.code = t.days_indoors) AS days_indoors, (SELECT min(cb.label) FROM codebook cb WHERE cb.column_name = 'growing_stress' AND cb.code = t.growing_stress) AS growing_stress, (SELECT min(cb.label) FROM codebook cb WHERE cb.column_name = 'changes_habits' AND cb.code = t.changes_habits) AS changes_habits, (SELECT min(cb.label) FROM codebook cb WHERE cb.column_name = 'mental_health_history' AND cb.code = t.mental_health_history) AS mental_health_history, (SELECT min(cb.label) FROM codebook cb WHERE cb.column_name = 'mood_swings' AND cb.code = t.mood_swings) AS mood_swings, (SELECT min(cb.label) FROM codebook cb WHERE cb.column_name = 'coping_struggles' AND cb.code = t.coping_struggles) AS coping_struggles, (SELECT min(cb.label) FROM codebook cb WHERE cb.column_name = 'work_interest' AND cb.code = t.work_interest) AS work_interest, (SELECT min(cb.label) FROM codebook cb WHERE cb.column_name = 'social_weakness' AND cb.code = t.social_weakness) AS social_weakness, (SELECT min(cb.label) FROM codebook cb WHERE cb.column_name = 'mental_health_interview' AND cb.code = t.mental_health_interview) AS mental_health_interview, (SELECT min(cb.label) FROM codebook cb WHERE cb.column_name = 'care_options' AND cb.code = t.care_options) AS care_options, t.day_name, t.season FROM coded_responses t
