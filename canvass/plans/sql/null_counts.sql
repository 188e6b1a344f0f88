-- null_counts: reference result in DuckDB SQL over the survey tables.
WITH raw AS (
  SELECT
    CASE WHEN submitted_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE submitted_at END AS submitted_at,
    CASE WHEN gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE gender END AS gender,
    CASE WHEN country IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE country END AS country,
    CASE WHEN occupation IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE occupation END AS occupation,
    CASE WHEN self_employed IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE self_employed END AS self_employed,
    CASE WHEN family_history IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE family_history END AS family_history,
    CASE WHEN treatment IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE treatment END AS treatment,
    CASE WHEN days_indoors IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE days_indoors END AS days_indoors,
    CASE WHEN growing_stress IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE growing_stress END AS growing_stress,
    CASE WHEN changes_habits IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE changes_habits END AS changes_habits,
    CASE WHEN mental_health_history IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE mental_health_history END AS mental_health_history,
    CASE WHEN mood_swings IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE mood_swings END AS mood_swings,
    CASE WHEN coping_struggles IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE coping_struggles END AS coping_struggles,
    CASE WHEN work_interest IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE work_interest END AS work_interest,
    CASE WHEN social_weakness IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE social_weakness END AS social_weakness,
    CASE WHEN mental_health_interview IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE mental_health_interview END AS mental_health_interview,
    CASE WHEN care_options IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE care_options END AS care_options
  FROM survey_raw
),
dedup AS (SELECT DISTINCT submitted_at, gender, country, occupation, self_employed, family_history, treatment, days_indoors, growing_stress, changes_habits, mental_health_history, mood_swings, coping_struggles, work_interest, social_weakness, mental_health_interview, care_options FROM raw),
mode_se AS (SELECT arg_min(self_employed, (-n, self_employed)) AS m FROM (SELECT self_employed, count(*) AS n FROM dedup WHERE self_employed IS NOT NULL GROUP BY 1))
SELECT 1 AS position, 'submitted_at' AS column_name, CAST(count(*) - count(submitted_at) AS BIGINT) AS nulls, CAST(count(*) - count(submitted_at) AS BIGINT) AS nulls_after_impute FROM dedup
UNION ALL SELECT 2 AS position, 'gender' AS column_name, CAST(count(*) - count(gender) AS BIGINT) AS nulls, CAST(count(*) - count(gender) AS BIGINT) AS nulls_after_impute FROM dedup
UNION ALL SELECT 3 AS position, 'country' AS column_name, CAST(count(*) - count(country) AS BIGINT) AS nulls, CAST(count(*) - count(country) AS BIGINT) AS nulls_after_impute FROM dedup
UNION ALL SELECT 4 AS position, 'occupation' AS column_name, CAST(count(*) - count(occupation) AS BIGINT) AS nulls, CAST(count(*) - count(occupation) AS BIGINT) AS nulls_after_impute FROM dedup
UNION ALL SELECT 5 AS position, 'self_employed' AS column_name, CAST(count(*) - count(self_employed) AS BIGINT) AS nulls, CAST(count(*) - count(coalesce(self_employed, (SELECT m FROM mode_se))) AS BIGINT) AS nulls_after_impute FROM dedup
UNION ALL SELECT 6 AS position, 'family_history' AS column_name, CAST(count(*) - count(family_history) AS BIGINT) AS nulls, CAST(count(*) - count(family_history) AS BIGINT) AS nulls_after_impute FROM dedup
UNION ALL SELECT 7 AS position, 'treatment' AS column_name, CAST(count(*) - count(treatment) AS BIGINT) AS nulls, CAST(count(*) - count(treatment) AS BIGINT) AS nulls_after_impute FROM dedup
UNION ALL SELECT 8 AS position, 'days_indoors' AS column_name, CAST(count(*) - count(days_indoors) AS BIGINT) AS nulls, CAST(count(*) - count(days_indoors) AS BIGINT) AS nulls_after_impute FROM dedup
UNION ALL SELECT 9 AS position, 'growing_stress' AS column_name, CAST(count(*) - count(growing_stress) AS BIGINT) AS nulls, CAST(count(*) - count(growing_stress) AS BIGINT) AS nulls_after_impute FROM dedup
UNION ALL SELECT 10 AS position, 'changes_habits' AS column_name, CAST(count(*) - count(changes_habits) AS BIGINT) AS nulls, CAST(count(*) - count(changes_habits) AS BIGINT) AS nulls_after_impute FROM dedup
UNION ALL SELECT 11 AS position, 'mental_health_history' AS column_name, CAST(count(*) - count(mental_health_history) AS BIGINT) AS nulls, CAST(count(*) - count(mental_health_history) AS BIGINT) AS nulls_after_impute FROM dedup
UNION ALL SELECT 12 AS position, 'mood_swings' AS column_name, CAST(count(*) - count(mood_swings) AS BIGINT) AS nulls, CAST(count(*) - count(mood_swings) AS BIGINT) AS nulls_after_impute FROM dedup
UNION ALL SELECT 13 AS position, 'coping_struggles' AS column_name, CAST(count(*) - count(coping_struggles) AS BIGINT) AS nulls, CAST(count(*) - count(coping_struggles) AS BIGINT) AS nulls_after_impute FROM dedup
UNION ALL SELECT 14 AS position, 'work_interest' AS column_name, CAST(count(*) - count(work_interest) AS BIGINT) AS nulls, CAST(count(*) - count(work_interest) AS BIGINT) AS nulls_after_impute FROM dedup
UNION ALL SELECT 15 AS position, 'social_weakness' AS column_name, CAST(count(*) - count(social_weakness) AS BIGINT) AS nulls, CAST(count(*) - count(social_weakness) AS BIGINT) AS nulls_after_impute FROM dedup
UNION ALL SELECT 16 AS position, 'mental_health_interview' AS column_name, CAST(count(*) - count(mental_health_interview) AS BIGINT) AS nulls, CAST(count(*) - count(mental_health_interview) AS BIGINT) AS nulls_after_impute FROM dedup
UNION ALL SELECT 17 AS position, 'care_options' AS column_name, CAST(count(*) - count(care_options) AS BIGINT) AS nulls, CAST(count(*) - count(care_options) AS BIGINT) AS nulls_after_impute FROM dedup
