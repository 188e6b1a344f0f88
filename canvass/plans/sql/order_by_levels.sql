-- order_by_levels: reference result in DuckDB SQL over the survey tables.
WITH lv AS (SELECT code, min(display_label) AS display_label, min(display_order) AS display_order FROM codebook WHERE column_name = 'days_indoors' GROUP BY code),
c AS (SELECT days_indoors, count(*) AS n FROM coded_responses WHERE days_indoors IS NOT NULL GROUP BY ALL)
SELECT lv.display_label AS days_indoors, CAST(lv.display_order AS INTEGER) AS display_order, CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM lv LEFT JOIN c ON c.days_indoors = lv.code
