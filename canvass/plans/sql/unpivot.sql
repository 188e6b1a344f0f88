-- unpivot: reference result in DuckDB SQL over the survey tables.
WITH seasons AS (SELECT * FROM (VALUES ('Spring'), ('Summer'), ('Autumn'), ('Winter')) v(season)),
c AS (SELECT season, days_indoors, count(*) AS n FROM coded_responses WHERE days_indoors IS NOT NULL AND season IS NOT NULL GROUP BY ALL),
t AS (SELECT season, sum(n) FILTER (WHERE days_indoors IN (1,2,3,4,5)) AS total FROM c GROUP BY season),
lv AS (SELECT code, min(display_label) AS display_label FROM codebook WHERE column_name = 'days_indoors' GROUP BY code)
SELECT seasons.season, lv.display_label AS days_indoors,
  CASE WHEN t.total IS NULL THEN NULL ELSE (CAST(coalesce(c.n, 0) AS DOUBLE) / NULLIF(CAST(t.total AS DOUBLE), 0) * 100) END AS pct
FROM seasons CROSS JOIN lv LEFT JOIN t ON t.season = seasons.season LEFT JOIN c ON c.season = seasons.season AND c.days_indoors = lv.code
