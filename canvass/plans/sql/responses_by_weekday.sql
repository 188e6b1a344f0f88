-- responses_by_weekday: reference result in DuckDB SQL over the survey tables.
WITH d AS (SELECT * FROM (VALUES ('Monday'), ('Tuesday'), ('Wednesday'), ('Thursday'), ('Friday'), ('Saturday'), ('Sunday')) v(day_name)),
c AS (SELECT day_name, count(*) AS n FROM coded_responses WHERE day_name IS NOT NULL GROUP BY ALL),
t AS (SELECT sum(n) AS total FROM c)
SELECT d.day_name, CAST(coalesce(c.n, 0) AS BIGINT) AS n, (CAST(coalesce(c.n, 0) AS DOUBLE) / NULLIF(CAST((SELECT total FROM t) AS DOUBLE), 0) * 100) AS share FROM d LEFT JOIN c ON c.day_name = d.day_name
