-- group_sem: reference result in DuckDB SQL over the survey tables.
WITH c AS (SELECT occupation, count(treatment) AS n, avg(treatment) AS mean, stddev_samp(treatment) AS std FROM coded_responses WHERE occupation IS NOT NULL GROUP BY occupation)
SELECT occupation, CAST(n AS BIGINT) AS n, mean, std / sqrt(n) AS sem, std / sqrt((SELECT count(*) FROM c)) AS sem_by_groups FROM c
