-- social_weakness_by_mood: reference result in DuckDB SQL over the survey tables.
WITH w AS (SELECT mood_swings, (CAST(count_if(social_weakness = 1) AS DOUBLE) / NULLIF(CAST((count_if(social_weakness = 1) + count_if(social_weakness = 2) + count_if(social_weakness = 3)) AS DOUBLE), 0) * 100) AS sw_no, (CAST(count_if(social_weakness = 2) AS DOUBLE) / NULLIF(CAST((count_if(social_weakness = 1) + count_if(social_weakness = 2) + count_if(social_weakness = 3)) AS DOUBLE), 0) * 100) AS sw_maybe, (CAST(count_if(social_weakness = 3) AS DOUBLE) / NULLIF(CAST((count_if(social_weakness = 1) + count_if(social_weakness = 2) + count_if(social_weakness = 3)) AS DOUBLE), 0) * 100) AS sw_yes FROM coded_responses WHERE mood_swings IS NOT NULL AND social_weakness IS NOT NULL GROUP BY mood_swings)
SELECT CASE mood_swings WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium' WHEN 3 THEN 'High' END AS mood_swings, lv AS social_weakness, pct
FROM w, LATERAL (VALUES ('No', sw_no), ('Maybe', sw_maybe), ('Yes', sw_yes)) v(lv, pct)
