-- complete_levels: reference result in DuckDB SQL over the survey tables.
WITH k AS (SELECT DISTINCT country FROM coded_responses WHERE country IS NOT NULL),
lv AS (SELECT DISTINCT code FROM codebook WHERE column_name = 'days_indoors'),
c AS (SELECT country, days_indoors, count(*) AS n FROM coded_responses WHERE country IS NOT NULL AND days_indoors IS NOT NULL GROUP BY ALL)
SELECT k.country, CAST(lv.code AS INTEGER) AS days_indoors, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM k CROSS JOIN lv LEFT JOIN c ON c.country = k.country AND c.days_indoors = lv.code
