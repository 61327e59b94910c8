"""DuckDB statements that state what the evaluation jobs return."""

SCORED_CTE = """
WITH scored AS (
  SELECT DISTINCT ON (outcome_id) * FROM model_outcomes
  WHERE label IS NOT NULL AND prediction IS NOT NULL
)
"""

RUN_ACCURACY_SQL = SCORED_CTE + """
SELECT run_id, test_set, max(model) AS model, CAST(count(*) AS BIGINT) AS n,
       CAST(count_if(prediction = label) AS BIGINT) AS k,
       count_if(prediction = label) / count(*) AS accuracy
FROM scored GROUP BY run_id, test_set
"""

ACCURACY_POSTERIOR_SQL = SCORED_CTE + """
, c AS (
  SELECT run_id, count(*) AS n, count_if(prediction = label) AS k FROM scored GROUP BY run_id
)
SELECT run_id, CAST(n AS BIGINT) AS n, CAST(k AS BIGINT) AS k,
       CAST(k + 1 AS DOUBLE) AS alpha, CAST(n - k + 1 AS DOUBLE) AS beta,
       (k + 1) / (n + 2.0) AS mean,
       sqrt((k + 1.0) * (n - k + 1.0) / ((n + 2.0) * (n + 2.0) * (n + 3.0))) AS sd
FROM c
"""

SUMMARIZE_TRIALS_SQL = SCORED_CTE + """
, r AS (
  SELECT run_id, max(model) AS model, count_if(prediction = label) / count(*) AS acc
  FROM scored GROUP BY run_id
)
SELECT model, CAST(count(*) AS BIGINT) AS runs, avg(acc) AS mean_acc,
       coalesce(stddev_pop(acc), 0.0) AS sd_acc
FROM r GROUP BY model
"""

KEPT_DRAWS_CTE = """
WITH kept AS (SELECT run_id, value, draw_id FROM sampler_draws WHERE NOT warmup AND NOT isnan(value))
"""

SUMMARIZE_DRAWS_SQL = KEPT_DRAWS_CTE + """
, ranked AS (
  SELECT run_id, value, row_number() OVER (PARTITION BY run_id ORDER BY value, draw_id) - 1 AS pos,
         count(*) OVER (PARTITION BY run_id) AS n
  FROM kept
), pairs AS (
  SELECT a.run_id, a.pos AS i, a.value AS lo_v, b.value AS hi_v
  FROM ranked a JOIN ranked b
    ON a.run_id = b.run_id AND b.pos = a.pos + CAST(floor(0.95 * a.n) AS BIGINT)
), best AS (
  SELECT run_id, arg_min(lo_v, (hi_v - lo_v, i)) AS hpd_low, arg_min(hi_v, (hi_v - lo_v, i)) AS hpd_high
  FROM pairs GROUP BY run_id
), stats AS (
  SELECT run_id, CAST(count(*) AS BIGINT) AS n, avg(value) AS mean, stddev_samp(value) AS sd,
         median(value) AS median
  FROM kept GROUP BY run_id
)
SELECT s.run_id, s.n, s.mean, s.sd, s.median, b.hpd_low, b.hpd_high
FROM stats s LEFT JOIN best b USING (run_id)
"""

DRAW_HISTOGRAM_SQL = KEPT_DRAWS_CTE + """
, rng AS (SELECT run_id, min(value) AS lo, max(value) AS hi FROM kept GROUP BY run_id),
binned AS (
  SELECT k.run_id,
         CASE WHEN r.hi = r.lo THEN 0
              ELSE least(CAST(floor((k.value - r.lo) / ((r.hi - r.lo) / 20.0)) AS INTEGER), 19) END AS bin
  FROM kept k JOIN rng r USING (run_id)
), counts AS (SELECT run_id, bin, count(*) AS c FROM binned GROUP BY ALL),
grid AS (SELECT run_id, lo, hi, unnest(range(0, 20)) AS bin FROM rng)
SELECT g.run_id, CAST(g.bin AS INTEGER) AS bin,
       g.lo + g.bin * ((g.hi - g.lo) / 20.0) AS bin_lo,
       g.lo + g.bin * ((g.hi - g.lo) / 20.0) + (g.hi - g.lo) / 20.0 AS bin_hi,
       CAST(coalesce(c.c, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN counts c ON c.run_id = g.run_id AND c.bin = g.bin
"""

DRAW_DENSITY_SQL = KEPT_DRAWS_CTE + """
, stats AS (
  SELECT run_id, count(*) AS n, stddev_samp(value) AS s, min(value) AS lo, max(value) AS hi
  FROM kept GROUP BY run_id HAVING count(*) >= 2 AND stddev_samp(value) > 0
), grid AS (
  SELECT run_id, n, s * pow(n, -0.2) AS h, lo, hi, unnest(range(0, 101)) AS point_no FROM stats
)
SELECT g.run_id, CAST(g.point_no AS INTEGER) AS point_no,
       g.lo + (g.hi - g.lo) * g.point_no / 100.0 AS x,
       sum(exp(-0.5 * pow((g.lo + (g.hi - g.lo) * g.point_no / 100.0 - k.value) / g.h, 2)))
         / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN kept k USING (run_id)
GROUP BY g.run_id, g.point_no, g.lo, g.hi, g.n, g.h
"""

SUBSAMPLE_SQL = """
WITH d AS (SELECT DISTINCT ON (outcome_id) run_id, outcome_id FROM model_outcomes),
h AS (
  SELECT run_id, outcome_id, CAST(('0x' || substr(md5('0:' || CAST(outcome_id AS VARCHAR)), 1, 15)) AS BIGINT) AS k
  FROM d
)
SELECT run_id, outcome_id FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY k, outcome_id) AS rn FROM h) WHERE rn <= 100
"""

POSTERIOR_DENSITY_SQL = """
WITH post AS (SELECT * FROM (""" + ACCURACY_POSTERIOR_SQL + """)),
grid AS (
  SELECT run_id, alpha, beta, greatest(mean - 10 * sd, 1e-6) AS lo, least(mean + 10 * sd, 1 - 1e-6) AS hi,
         unnest(range(0, 201)) AS point_no
  FROM post
), xs AS (SELECT *, lo + (hi - lo) * point_no / 200.0 AS x FROM grid)
SELECT run_id, CAST(point_no AS INTEGER) AS point_no, x,
       exp((alpha - 1) * ln(x) + (beta - 1) * ln(1 - x) - (lgamma(alpha) + lgamma(beta) - lgamma(alpha + beta)))
         AS density
FROM xs
"""
