-- encode_ordinal: reference result in DuckDB SQL over the survey tables.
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
)
SELECT submitted_at, gender, country, occupation, self_employed, family_history, treatment, (SELECT CAST(min(cb.code) AS INTEGER) FROM codebook cb WHERE cb.column_name = 'days_indoors' AND cb.label = raw.days_indoors) AS days_indoors, (SELECT CAST(min(cb.code) AS INTEGER) FROM codebook cb WHERE cb.column_name = 'growing_stress' AND cb.label = raw.growing_stress) AS growing_stress, (SELECT CAST(min(cb.code) AS INTEGER) FROM codebook cb WHERE cb.column_name = 'changes_habits' AND cb.label = raw.changes_habits) AS changes_habits, (SELECT CAST(min(cb.code) AS INTEGER) FROM codebook cb WHERE cb.column_name = 'mental_health_history' AND cb.label = raw.mental_health_history) AS mental_health_history, (SELECT CAST(min(cb.code) AS INTEGER) FROM codebook cb WHERE cb.column_name = 'mood_swings' AND cb.label = raw.mood_swings) AS mood_swings, coping_struggles, (SELECT CAST(min(cb.code) AS INTEGER) FROM codebook cb WHERE cb.column_name = 'work_interest' AND cb.label = raw.work_interest) AS work_interest, (SELECT CAST(min(cb.code) AS INTEGER) FROM codebook cb WHERE cb.column_name = 'social_weakness' AND cb.label = raw.social_weakness) AS social_weakness, (SELECT CAST(min(cb.code) AS INTEGER) FROM codebook cb WHERE cb.column_name = 'mental_health_interview' AND cb.label = raw.mental_health_interview) AS mental_health_interview, (SELECT CAST(min(cb.code) AS INTEGER) FROM codebook cb WHERE cb.column_name = 'care_options' AND cb.label = raw.care_options) AS care_options FROM raw
