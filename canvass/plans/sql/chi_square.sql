-- chi_square: reference result in DuckDB SQL over the survey tables.
WITH cells AS (SELECT gender AS a, treatment AS b, CAST(count(*) AS DOUBLE) AS o FROM coded_responses WHERE gender IS NOT NULL AND treatment IS NOT NULL AND TRUE GROUP BY ALL),
rt AS (SELECT a, sum(o) AS r FROM cells GROUP BY ALL),
ct AS (SELECT b, sum(o) AS c FROM cells GROUP BY ALL),
rm AS (SELECT count(*) AS nr, product(r) AS pr, sum(r) AS n FROM rt GROUP BY ALL),
cm AS (SELECT count(*) AS nc, product(c) AS pc FROM ct GROUP BY ALL),
ex AS (
  SELECT x.o, rt.r * ct.c / rm.n AS e, rm.n, rm.nr, rm.pr, cm.nc, cm.pc
  FROM cells x JOIN rt ON TRUE AND x.a = rt.a JOIN ct ON TRUE AND x.b = ct.b
  JOIN rm ON TRUE JOIN cm ON TRUE
),
agg AS (
  SELECT any_value(n) AS n, any_value(nr) AS nr, any_value(nc) AS nc, any_value(pr) AS pr, any_value(pc) AS pc,
    sum((o - e) ^ 2 / e) AS obs_terms, sum(e) AS obs_e, max(abs(o - e)) AS dev
  FROM ex GROUP BY ALL
),
tst AS (
  SELECT CAST(n AS BIGINT) AS n, CAST((nr - 1) * (nc - 1) AS INTEGER) AS dof, nr AS la, nc AS lb,
    CASE WHEN (nr - 1) * (nc - 1) = 0 THEN 0.0
         WHEN (nr - 1) * (nc - 1) = 1 AND TRUE THEN n ^ 3 * greatest(dev - 0.5, 0.0) ^ 2 / (pr * pc)
         ELSE obs_terms + greatest(n - obs_e, 0.0) END AS chi2
  FROM agg
)
SELECT n, chi2, dof, (CASE WHEN dof <= 0 OR chi2 <= 0 THEN 1.0 WHEN chi2 / 2 > 1500 THEN 0.0 ELSE greatest(0.0, 1 - (SELECT sum(exp((dof / 2.0 + r.range) * ln(chi2 / 2.0) - chi2 / 2.0 - lgamma(dof / 2.0 + r.range + 1))) FROM range(2000) r)) END) AS p_value FROM tst
