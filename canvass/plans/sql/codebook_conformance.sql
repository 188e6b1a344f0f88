-- codebook_conformance: reference result in DuckDB SQL over the survey tables.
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
lng AS (SELECT 'gender' AS column_name, gender AS value FROM raw
UNION ALL SELECT 'self_employed' AS column_name, self_employed AS value FROM raw
UNION ALL SELECT 'family_history' AS column_name, family_history AS value FROM raw
UNION ALL SELECT 'treatment' AS column_name, treatment AS value FROM raw
UNION ALL SELECT 'days_indoors' AS column_name, days_indoors AS value FROM raw
UNION ALL SELECT 'growing_stress' AS column_name, growing_stress AS value FROM raw
UNION ALL SELECT 'changes_habits' AS column_name, changes_habits AS value FROM raw
UNION ALL SELECT 'mental_health_history' AS column_name, mental_health_history AS value FROM raw
UNION ALL SELECT 'mood_swings' AS column_name, mood_swings AS value FROM raw
UNION ALL SELECT 'coping_struggles' AS column_name, coping_struggles AS value FROM raw
UNION ALL SELECT 'work_interest' AS column_name, work_interest AS value FROM raw
UNION ALL SELECT 'social_weakness' AS column_name, social_weakness AS value FROM raw
UNION ALL SELECT 'mental_health_interview' AS column_name, mental_health_interview AS value FROM raw
UNION ALL SELECT 'care_options' AS column_name, care_options AS value FROM raw)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows FROM lng
WHERE value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM codebook cb WHERE cb.column_name = lng.column_name AND cb.label = lng.value)
GROUP BY ALL
