"""Reference SQL (DuckDB) for the sampling jobs and the closed-form models.

Selections use the same seeded hash as the jobs: the first 15 hex digits of
md5('seed:record_id:review_id') as a bigint, ties broken by the ids.
"""

from delaykit.plans.feature_sql import SCORING_FEATURES_SQL, TRAINING_FEATURES_SQL

FEATURES = ["month", "day_of_month", "day_of_week", "carrier_id", "origin_id", "dest_id",
            "distance", "flights_count", "airline_mean_delay", "airline_rating",
            "num_of_airline_reviews", "origin_avg_dep_delay"]

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)
_NON_NEGATIVE = " AND ".join(f"{c} >= 0" for c in FEATURES)


def _hash(seed) -> str:
    return f"('0x' || substr(md5('{seed}:' || record_id || ':' || review_id), 1, 15))::BIGINT"


_BASE = f"""
tf AS ({TRAINING_FEATURES_SQL}),
sf AS ({SCORING_FEATURES_SQL}),
complete AS (SELECT * FROM tf WHERE {_COMPLETE}),
n AS (SELECT count(*) FILTER (WHERE label = 1.0) AS n1, count(*) FILTER (WHERE label = 0.0) AS n0 FROM complete),
ranked_negatives AS (
  SELECT *, row_number() OVER (ORDER BY {_hash(42)}, record_id, review_id) AS rn
  FROM complete WHERE label = 0.0),
balanced AS (
  SELECT * FROM complete WHERE label = 1.0
  UNION ALL
  SELECT * EXCLUDE (rn) FROM ranked_negatives WHERE rn <= (SELECT least(n1, n0) FROM n))
"""

CLASS_COUNTS_SQL = f"""
WITH {_BASE},
c AS (SELECT label, count(*) AS rows FROM tf GROUP BY label)
SELECT label, rows,
       label = (SELECT label FROM c ORDER BY rows, label LIMIT 1) AS is_minority
FROM c
"""

BALANCED_TRAINING_SET_SQL = f"WITH {_BASE} SELECT record_id, review_id, label FROM balanced"

FEATURE_VECTORS_SQL = f"""
WITH {_BASE}
SELECT record_id, review_id, label,
       [{", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURES)}] AS features
FROM complete
"""

HOLDOUT_SPLIT_SQL = f"""
WITH {_BASE},
reg AS (SELECT * FROM complete WHERE arr_delay IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (ORDER BY {_hash(11)}, record_id, review_id) AS rn FROM reg)
SELECT record_id, review_id,
       CASE WHEN rn <= floor(0.3 * (SELECT count(*) FROM reg) + 0.5) THEN 'holdout' ELSE 'fit' END AS split
FROM ranked
"""

STRATIFIED_HOLDOUT_SPLIT_SQL = f"""
WITH {_BASE},
ranked AS (
  SELECT record_id, review_id, label,
         row_number() OVER (PARTITION BY label ORDER BY
           CASE WHEN label = 0.0 THEN {_hash(7464681154782325311)} ELSE {_hash(978951451735623534)} END,
           record_id, review_id) AS rn,
         count(*) OVER (PARTITION BY label) AS n
  FROM balanced)
SELECT record_id, review_id, label,
       CASE WHEN rn <= floor(0.3 * n + 0.5) THEN 'holdout' ELSE 'fit' END AS split
FROM ranked
"""

_NB_TERMS = " + ".join(
    f"s.{c} * (ln(m.s_{c} + 1) - ln(m.total + 12))" for c in FEATURES)

NAIVE_BAYES_CLASSIFIER_SQL = f"""
WITH {_BASE},
fit AS (SELECT * FROM balanced WHERE {_NON_NEGATIVE}),
model AS (
  SELECT label, count(*) AS n_c, {", ".join(f"sum({c}) AS s_{c}" for c in FEATURES)},
         {" + ".join(f"sum({c})" for c in FEATURES)} AS total
  FROM fit GROUP BY label),
scored AS (SELECT * FROM sf WHERE {_COMPLETE} AND {_NON_NEGATIVE}),
joint AS (
  SELECT s.record_id, s.review_id, s.label, m.label AS cls,
         ln((m.n_c + 1) / ((SELECT count(*) FROM fit) + 2)) + {_NB_TERMS} AS score
  FROM scored s CROSS JOIN model m)
SELECT record_id, review_id, label,
       CASE WHEN max(score) FILTER (WHERE cls = 1.0) > max(score) FILTER (WHERE cls = 0.0)
            THEN 1.0 ELSE 0.0 END AS prediction
FROM joint GROUP BY record_id, review_id, label
"""

ISOTONIC_REGRESSION_DELAY_SQL = f"""
WITH {_BASE},
fit AS (SELECT month, arr_delay FROM complete WHERE arr_delay IS NOT NULL),
per_month AS (SELECT month, sum(arr_delay) AS s, count(*) AS c FROM fit GROUP BY month),
ranges AS (
  SELECT a.month AS i, b.month AS j, sum(p.s) / sum(p.c) AS mean
  FROM per_month a JOIN per_month b ON a.month <= b.month
  JOIN per_month p ON p.month BETWEEN a.month AND b.month
  GROUP BY a.month, b.month),
fitted AS (
  SELECT x.month, max(mn) AS value
  FROM per_month x
  JOIN (SELECT r.i, x2.month AS x, min(r.mean) AS mn
        FROM ranges r JOIN per_month x2 ON r.i <= x2.month AND r.j >= x2.month
        GROUP BY r.i, x2.month) q ON q.x = x.month
  GROUP BY x.month)
SELECT s.record_id, s.review_id, s.arr_delay AS label, f.value AS prediction
FROM sf s JOIN fitted f ON f.month = s.month
WHERE s.arr_delay IS NOT NULL AND {" AND ".join(f"s.{c} IS NOT NULL" for c in FEATURES)}
"""
