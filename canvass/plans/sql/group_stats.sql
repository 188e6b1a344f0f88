-- group_stats: reference result in DuckDB SQL over the survey tables.
SELECT season, 'treatment' AS measure, CAST(count(treatment) AS BIGINT) AS n, avg(treatment) AS mean, stddev_samp(treatment) AS std FROM coded_responses WHERE season IS NOT NULL GROUP BY season
UNION ALL SELECT season, 'growing_stress', CAST(count(growing_stress) AS BIGINT), avg(growing_stress), stddev_samp(growing_stress) FROM coded_responses WHERE season IS NOT NULL GROUP BY season
