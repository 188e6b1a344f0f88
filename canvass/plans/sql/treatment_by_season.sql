-- treatment_by_season: reference result in DuckDB SQL over the survey tables.
WITH seasons AS (SELECT * FROM (VALUES ('Spring'), ('Summer'), ('Autumn'), ('Winter')) v(season)),
c AS (SELECT season, count_if(treatment = 0) AS n0, count_if(treatment = 1) AS n1, count(*) AS n FROM coded_responses WHERE treatment IS NOT NULL AND season IS NOT NULL GROUP BY season)
SELECT seasons.season, (CAST(n0 AS DOUBLE) / NULLIF(CAST(n AS DOUBLE), 0) * 100) AS no_pct, (CAST(n1 AS DOUBLE) / NULLIF(CAST(n AS DOUBLE), 0) * 100) AS yes_pct FROM seasons LEFT JOIN c ON seasons.season = c.season
