"""Equivalent SQL (DuckDB dialect) for the monthly monitoring jobs."""

from wardline.plans.sql_common import with_silver

READMISSION_RISE_ONSET_SQL = with_silver(
    """
, monthly AS (SELECT hospital_id, CAST(date_trunc('month', admission_date) AS DATE) AS m, count(*)::HUGEINT AS n, sum(is_readmission_30d)::HUGEINT AS r
              FROM flags WHERE hospital_id IS NOT NULL AND admission_date IS NOT NULL GROUP BY ALL),
base AS (SELECT hospital_id, sum(n)::HUGEINT AS n0, sum(r)::HUGEINT AS r0 FROM monthly WHERE m < DATE '2023-01-01' GROUP BY 1 HAVING sum(n) >= 30),
total AS (SELECT *, sum(100 * n0 * r - 120 * r0 * n) OVER (PARTITION BY hospital_id ORDER BY m) AS t
          FROM monthly JOIN base USING (hospital_id) WHERE m >= DATE '2023-01-01'),
chart AS (SELECT *, t - least(0, min(t) OVER (PARTITION BY hospital_id ORDER BY m)) AS s FROM total),
alarm AS (SELECT * FROM chart WHERE s >= 1000 * n0 QUALIFY row_number() OVER (PARTITION BY hospital_id ORDER BY m) = 1)
SELECT hospital_id, r0::DOUBLE / n0::DOUBLE AS baseline_rate,
       (SELECT min(c.m) FROM chart c WHERE c.hospital_id = a.hospital_id AND c.m <= a.m
          AND c.m > coalesce((SELECT max(z.m) FROM chart z WHERE z.hospital_id = a.hospital_id AND z.m < a.m AND z.s = 0), DATE '0001-01-01')) AS rise_began,
       m AS alarm_month, s::DOUBLE / (100 * n0)::DOUBLE AS excess
FROM alarm a
"""
)

# The growth factors are taken from the full grid of admission months and delays.
LATE_VISIT_ESTIMATE_SQL = with_silver(
    """
, first_line AS (SELECT landing_day,
    CASE WHEN regexp_full_match(admission_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(admission_date, '%Y-%m-%d') AS DATE) END AS admitted
  FROM acc_visit WHERE visit_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY landing_day, src_file, src_line) = 1),
v AS (SELECT CAST(date_trunc('month', admitted) AS DATE) AS m, landing_day < DATE '2025-07-01' AS early,
             greatest(0, date_diff('month', admitted, landing_day)) AS delay, date_diff('month', admitted, DATE '2025-07-01') - 1 AS age
      FROM first_line WHERE admitted < DATE '2025-07-01'),
months AS (SELECT m, age, count(*) FILTER (early) AS landed, count(*) FILTER (NOT early) AS later FROM v GROUP BY ALL HAVING landed > 0),
grid AS (SELECT months.m, months.age, g.k, (SELECT count(*) FROM v WHERE v.m = months.m AND v.early AND v.delay <= g.k) AS n
         FROM months, (SELECT unnest(range(0, (SELECT max(age) + 1 FROM months))) AS k) g),
factor AS (SELECT a.k, CASE WHEN sum(b.n) > 0 THEN sum(a.n) / sum(b.n) ELSE 1 END AS f
           FROM grid a JOIN grid b ON b.m = a.m AND b.k = a.k - 1 WHERE a.age >= a.k GROUP BY a.k)
SELECT m AS admission_month, landed::BIGINT AS landed, landed * coalesce((SELECT product(f) FROM factor WHERE k > age), 1)::DOUBLE AS expected,
       later::BIGINT AS landed_later
FROM months
"""
)
