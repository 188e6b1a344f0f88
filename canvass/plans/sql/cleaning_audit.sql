-- cleaning_audit: reference result in DuckDB SQL over the survey tables.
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
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM raw) AS raw_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM raw) - (SELECT CAST(count(*) AS BIGINT) FROM dedup) AS duplicate_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM dedup) AS clean_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM dedup WHERE self_employed IS NULL) AS self_employed_nulls,
  (SELECT m FROM mode_se) AS self_employed_mode,
  (SELECT CAST(count(*) AS BIGINT) FROM dedup WHERE coalesce(self_employed, (SELECT m FROM mode_se)) IS NULL) AS nulls_after_impute,
  (SELECT min((CASE WHEN regexp_matches(submitted_at, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$') THEN try_strptime(submitted_at, '%m/%d/%Y %H:%M') END)) FROM dedup) AS first_submitted_at,
  (SELECT max((CASE WHEN regexp_matches(submitted_at, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$') THEN try_strptime(submitted_at, '%m/%d/%Y %H:%M') END)) FROM dedup) AS last_submitted_at
