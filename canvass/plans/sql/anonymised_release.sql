WITH first_step AS (
  SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY gender, country, occupation) >= 10 THEN occupation END AS occupation) FROM coded_responses
),
second_step AS (
  SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY gender, country, occupation) >= 10 THEN country END AS country) FROM first_step
)
SELECT gender, country, occupation, self_employed, family_history, treatment, days_indoors, growing_stress, changes_habits, mental_health_history, mood_swings, coping_struggles, work_interest, social_weakness, mental_health_interview, care_options
FROM second_step
QUALIFY count(*) OVER (PARTITION BY gender, country, occupation) >= 10
