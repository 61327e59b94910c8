"""DuckDB statements that state what the neighbour jobs return, by brute force."""

_TARGET_CTE = """
WITH v AS (
  SELECT vec_id, features, label,
         [list_avg(list_filter(features, lambda x, i: i % 2 = 1)),
          list_avg(list_filter(features, lambda x, i: i % 2 = 0))] AS y
  FROM digit_vectors
)
"""

NEAREST_VECTORS_SQL = """
SELECT vec_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance FROM (
  SELECT a.vec_id, b.vec_id AS neighbor_id, list_distance(a.features, b.features) AS distance,
         row_number() OVER (PARTITION BY a.vec_id
                            ORDER BY list_distance(a.features, b.features), b.vec_id) AS rank
  FROM digit_vectors a JOIN digit_vectors b ON a.vec_id <> b.vec_id)
WHERE rank <= 5
"""

_KNN_PRED_CTE = _TARGET_CTE + """
, nn AS (
  SELECT * FROM (
    SELECT q.vec_id, t.y, list_distance(q.features, t.features) AS d,
           row_number() OVER (PARTITION BY q.vec_id ORDER BY list_distance(q.features, t.features), t.vec_id) AS r
    FROM v q JOIN v t ON q.label IS NULL AND t.label IS NOT NULL)
  WHERE r <= 5
), pred AS (
  SELECT vec_id,
    CASE WHEN bool_or(d = 0)
      THEN [sum(CASE WHEN d = 0 THEN y[1] ELSE 0 END) / count_if(d = 0),
            sum(CASE WHEN d = 0 THEN y[2] ELSE 0 END) / count_if(d = 0)]
      ELSE [sum(y[1] / d) / sum(1 / d), sum(y[2] / d) / sum(1 / d)] END AS pred
  FROM nn GROUP BY vec_id
)
"""

KNN_REGRESSOR_SQL = _KNN_PRED_CTE + "SELECT vec_id, pred FROM pred"

DISTANCE_R2_SQL = _KNN_PRED_CTE + """
, scored AS (SELECT v.y, p.pred FROM pred p JOIN v USING (vec_id)),
c AS (SELECT avg(y[1]) AS c0, avg(y[2]) AS c1, count(*) AS n FROM scored),
uv AS (
  SELECT avg(sqrt(pow(y[1] - pred[1], 2) + pow(y[2] - pred[2], 2))) AS u,
         avg(sqrt(pow(y[1] - c0, 2) + pow(y[2] - c1, 2))) AS v, any_value(n) AS n
  FROM scored, c
)
SELECT CAST(n AS BIGINT) AS n, u, v, CASE WHEN v <> 0 THEN 1 - u / v END AS r2 FROM uv
"""

# The seeded hash draw: the first 15 hex digits of md5(seed || ':' || key) as an integer.
_H = "CAST(('0x' || substr(md5({text}), 1, 15)) AS BIGINT)"

TRAIN_TEST_SPLIT_SQL = """
WITH h AS (
  SELECT vec_id, """ + _H.format(text="'0:split:' || CAST(vec_id AS VARCHAR)") + """ AS k FROM digit_vectors
), r AS (SELECT vec_id, row_number() OVER (ORDER BY k, vec_id) - 1 AS pos, count(*) OVER () AS n FROM h)
SELECT vec_id, CASE WHEN pos < ceil(n * 0.2) THEN 'test' ELSE 'train' END AS part FROM r
"""

_DRAWS_CTE = """
WITH rows AS (SELECT vec_id, row_number() OVER (ORDER BY vec_id) - 1 AS r FROM digit_vectors),
n AS (SELECT count(*) AS n FROM digit_vectors),
draws AS (
  SELECT d AS draw,
         CAST(floor(""" + _H.format(text="'0:draw:' || CAST(d AS VARCHAR)") + """ / 1152921504606846976.0
                    * (SELECT n FROM n)) AS BIGINT) AS r
  FROM (SELECT unnest(range(0, {count})) AS d)
)
"""

BOOTSTRAP_SAMPLE_SQL = _DRAWS_CTE.format(
    count="(SELECT greatest(1, CAST(floor(0.02 * count(*)) AS BIGINT)) FROM digit_vectors)") + """
SELECT CAST(draw AS BIGINT) AS draw, vec_id FROM draws JOIN rows USING (r)
"""

NESTED_SIZE_SAMPLES_SQL = _DRAWS_CTE.format(count="(SELECT n FROM n)") + """
, fr AS (SELECT i / 10.0 AS fraction, ((SELECT n FROM n) * i) // 10 AS size FROM (SELECT unnest(range(1, 11)) AS i))
SELECT fraction, CAST(draw AS BIGINT) AS draw, vec_id
FROM draws JOIN rows USING (r) JOIN fr ON draws.draw < fr.size
"""

LABEL_DIGITS_SQL = """
WITH pairs AS (
  SELECT q.vec_id, q.label AS truth, t.vec_id AS voter, t.label,
         list_distance(q.features, t.features) AS euclidean,
         list_sum(list_transform(list_zip(q.features, t.features), lambda p: abs(p[1] - p[2]))) AS cityblock,
         list_max(list_transform(list_zip(q.features, t.features), lambda p: abs(p[1] - p[2]))) AS chebyshev
  FROM digit_vectors q JOIN digit_vectors t ON q.vec_id <> t.vec_id AND t.label IS NOT NULL
), far AS (
  SELECT vec_id, truth, voter, label, 1 AS m, euclidean AS d FROM pairs
  UNION ALL SELECT vec_id, truth, voter, label, 2, cityblock FROM pairs
  UNION ALL SELECT vec_id, truth, voter, label, 3, chebyshev FROM pairs
), near AS (
  SELECT *, row_number() OVER (PARTITION BY m, vec_id ORDER BY d, voter) AS r FROM far
  QUALIFY r <= 9
), settings AS (
  SELECT m, k, w FROM range(1, 4) a(m), range(1, 10) b(k), range(2) c(w)
), weighed AS (
  SELECT s.m, s.k, s.w, vec_id, truth, label,
         CASE WHEN s.w = 0 THEN 1.0 WHEN min(d) OVER (PARTITION BY s.m, s.k, s.w, vec_id) > 0 THEN 1 / d
              WHEN d = 0 THEN 1.0 ELSE 0.0 END AS weight
  FROM settings s JOIN near n ON n.m = s.m AND n.r <= s.k
), votes AS (
  SELECT m, k, w, vec_id, truth, label, sum(weight) AS weight FROM weighed GROUP BY ALL
), winners AS (
  SELECT m, k, w, vec_id, truth, label, weight / sum(weight) OVER (PARTITION BY m, k, w, vec_id) AS share
  FROM votes QUALIFY row_number() OVER (PARTITION BY m, k, w, vec_id ORDER BY weight DESC, label) = 1
), best AS (
  SELECT s.m, s.k, s.w FROM settings s LEFT JOIN winners v ON (v.m, v.k, v.w) = (s.m, s.k, s.w)
  GROUP BY ALL ORDER BY count_if(truth = label) DESC, s.m, s.k, s.w LIMIT 1
)
SELECT v.vec_id, n.label AS prediction, n.share
FROM digit_vectors v CROSS JOIN best b
LEFT JOIN winners n ON n.vec_id = v.vec_id AND (n.m, n.k, n.w) = (b.m, b.k, b.w)
WHERE v.label IS NULL
"""
