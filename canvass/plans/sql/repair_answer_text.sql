WITH tokens(token) AS (VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'), ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')),
clean AS (
  SELECT row_number() OVER () AS id,
    CASE WHEN trim(submitted_at, ' ' || chr(9)) NOT IN (SELECT token FROM tokens) THEN submitted_at END AS submitted_at,
    CASE WHEN trim(gender, ' ' || chr(9)) NOT IN (SELECT token FROM tokens) THEN gender END AS gender,
    CASE WHEN trim(country, ' ' || chr(9)) NOT IN (SELECT token FROM tokens) THEN country END AS country,
    CASE WHEN trim(occupation, ' ' || chr(9)) NOT IN (SELECT token FROM tokens) THEN occupation END AS occupation,
    CASE WHEN trim(self_employed, ' ' || chr(9)) NOT IN (SELECT token FROM tokens) THEN self_employed END AS self_employed,
    CASE WHEN trim(family_history, ' ' || chr(9)) NOT IN (SELECT token FROM tokens) THEN family_history END AS family_history,
    CASE WHEN trim(treatment, ' ' || chr(9)) NOT IN (SELECT token FROM tokens) THEN treatment END AS treatment,
    CASE WHEN trim(days_indoors, ' ' || chr(9)) NOT IN (SELECT token FROM tokens) THEN days_indoors END AS days_indoors,
    CASE WHEN trim(growing_stress, ' ' || chr(9)) NOT IN (SELECT token FROM tokens) THEN growing_stress END AS growing_stress,
    CASE WHEN trim(changes_habits, ' ' || chr(9)) NOT IN (SELECT token FROM tokens) THEN changes_habits END AS changes_habits,
    CASE WHEN trim(mental_health_history, ' ' || chr(9)) NOT IN (SELECT token FROM tokens) THEN mental_health_history END AS mental_health_history,
    CASE WHEN trim(mood_swings, ' ' || chr(9)) NOT IN (SELECT token FROM tokens) THEN mood_swings END AS mood_swings,
    CASE WHEN trim(coping_struggles, ' ' || chr(9)) NOT IN (SELECT token FROM tokens) THEN coping_struggles END AS coping_struggles,
    CASE WHEN trim(work_interest, ' ' || chr(9)) NOT IN (SELECT token FROM tokens) THEN work_interest END AS work_interest,
    CASE WHEN trim(social_weakness, ' ' || chr(9)) NOT IN (SELECT token FROM tokens) THEN social_weakness END AS social_weakness,
    CASE WHEN trim(mental_health_interview, ' ' || chr(9)) NOT IN (SELECT token FROM tokens) THEN mental_health_interview END AS mental_health_interview,
    CASE WHEN trim(care_options, ' ' || chr(9)) NOT IN (SELECT token FROM tokens) THEN care_options END AS care_options
  FROM survey_raw
),
labels AS (
  SELECT column_name, bare, min(label) AS label FROM (
    SELECT column_name, label, regexp_replace(lower(label), '\s+', '', 'g') AS bare FROM codebook
    UNION ALL SELECT column_name, label, regexp_replace(lower(display_label), '\s+', '', 'g') FROM codebook
  ) GROUP BY ALL
),
country_counts AS (
  SELECT country AS value, regexp_replace(lower(country), '\s+', '', 'g') AS bare, count(*) AS n FROM clean WHERE country IS NOT NULL GROUP BY ALL
),
country_usual AS (
  SELECT bare, trim(value) AS spelling FROM country_counts QUALIFY row_number() OVER (PARTITION BY bare ORDER BY n DESC, value) = 1
),
occupation_counts AS (
  SELECT occupation AS value, regexp_replace(lower(occupation), '\s+', '', 'g') AS bare, count(*) AS n FROM clean WHERE occupation IS NOT NULL GROUP BY ALL
),
occupation_usual AS (
  SELECT bare, trim(value) AS spelling FROM occupation_counts QUALIFY row_number() OVER (PARTITION BY bare ORDER BY n DESC, value) = 1
)
SELECT
  clean.submitted_at,
  coalesce((SELECT label FROM labels WHERE column_name = 'gender' AND bare = regexp_replace(lower(clean.gender), '\s+', '', 'g')), clean.gender) AS gender,
  country_usual.spelling AS country,
  occupation_usual.spelling AS occupation,
  coalesce((SELECT label FROM labels WHERE column_name = 'self_employed' AND bare = regexp_replace(lower(clean.self_employed), '\s+', '', 'g')), clean.self_employed) AS self_employed,
  coalesce((SELECT label FROM labels WHERE column_name = 'family_history' AND bare = regexp_replace(lower(clean.family_history), '\s+', '', 'g')), clean.family_history) AS family_history,
  coalesce((SELECT label FROM labels WHERE column_name = 'treatment' AND bare = regexp_replace(lower(clean.treatment), '\s+', '', 'g')), clean.treatment) AS treatment,
  coalesce((SELECT label FROM labels WHERE column_name = 'days_indoors' AND bare = regexp_replace(lower(clean.days_indoors), '\s+', '', 'g')), clean.days_indoors) AS days_indoors,
  coalesce((SELECT label FROM labels WHERE column_name = 'growing_stress' AND bare = regexp_replace(lower(clean.growing_stress), '\s+', '', 'g')), clean.growing_stress) AS growing_stress,
  coalesce((SELECT label FROM labels WHERE column_name = 'changes_habits' AND bare = regexp_replace(lower(clean.changes_habits), '\s+', '', 'g')), clean.changes_habits) AS changes_habits,
  coalesce((SELECT label FROM labels WHERE column_name = 'mental_health_history' AND bare = regexp_replace(lower(clean.mental_health_history), '\s+', '', 'g')), clean.mental_health_history) AS mental_health_history,
  coalesce((SELECT label FROM labels WHERE column_name = 'mood_swings' AND bare = regexp_replace(lower(clean.mood_swings), '\s+', '', 'g')), clean.mood_swings) AS mood_swings,
  coalesce((SELECT label FROM labels WHERE column_name = 'coping_struggles' AND bare = regexp_replace(lower(clean.coping_struggles), '\s+', '', 'g')), clean.coping_struggles) AS coping_struggles,
  coalesce((SELECT label FROM labels WHERE column_name = 'work_interest' AND bare = regexp_replace(lower(clean.work_interest), '\s+', '', 'g')), clean.work_interest) AS work_interest,
  coalesce((SELECT label FROM labels WHERE column_name = 'social_weakness' AND bare = regexp_replace(lower(clean.social_weakness), '\s+', '', 'g')), clean.social_weakness) AS social_weakness,
  coalesce((SELECT label FROM labels WHERE column_name = 'mental_health_interview' AND bare = regexp_replace(lower(clean.mental_health_interview), '\s+', '', 'g')), clean.mental_health_interview) AS mental_health_interview,
  coalesce((SELECT label FROM labels WHERE column_name = 'care_options' AND bare = regexp_replace(lower(clean.care_options), '\s+', '', 'g')), clean.care_options) AS care_options
FROM clean
LEFT JOIN country_usual ON country_usual.bare = regexp_replace(lower(clean.country), '\s+', '', 'g')
LEFT JOIN occupation_usual ON occupation_usual.bare = regexp_replace(lower(clean.occupation), '\s+', '', 'g')
