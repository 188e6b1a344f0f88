-- days_indoors_by_season: reference result in DuckDB SQL over the survey tables.
WITH seasons AS (SELECT * FROM (VALUES ('Spring'), ('Summer'), ('Autumn'), ('Winter')) v(season)),
c AS (SELECT season, count_if(days_indoors = 5) AS n5, count_if(days_indoors = 1) AS n1, count_if(days_indoors = 2) AS n2, count_if(days_indoors = 3) AS n3, count_if(days_indoors = 4) AS n4, count_if(days_indoors IN (1,2,3,4,5)) AS n FROM coded_responses WHERE days_indoors IS NOT NULL AND season IS NOT NULL GROUP BY season)
SELECT seasons.season, (CAST(n5 AS DOUBLE) / NULLIF(CAST(n AS DOUBLE), 0) * 100) AS go_out_pct, (CAST(n1 AS DOUBLE) / NULLIF(CAST(n AS DOUBLE), 0) * 100) AS days_1_14_pct, (CAST(n2 AS DOUBLE) / NULLIF(CAST(n AS DOUBLE), 0) * 100) AS days_15_30_pct, (CAST(n3 AS DOUBLE) / NULLIF(CAST(n AS DOUBLE), 0) * 100) AS days_31_60_pct, (CAST(n4 AS DOUBLE) / NULLIF(CAST(n AS DOUBLE), 0) * 100) AS over_2_months_pct FROM seasons LEFT JOIN c ON seasons.season = c.season
