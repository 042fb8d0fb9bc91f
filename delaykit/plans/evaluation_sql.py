"""Reference SQL (DuckDB) for the evaluation jobs over the stand-in models."""

STAND_IN_ROWS_CTE = """
scored AS (
  SELECT CASE WHEN cancelled = 1 OR arr_delay_new IS NULL OR arr_delay_new > 15 THEN 1.0 ELSE 0.0 END AS label,
         CASE WHEN dep_delay_new IS NULL OR dep_delay_new > 15 THEN 1.0 ELSE 0.0 END AS prediction
  FROM flight_legs),
conf AS (SELECT label, prediction, count(*) AS rows FROM scored GROUP BY label, prediction),
per AS (
  SELECT t.label, t.support,
         CASE WHEN coalesce(p.predicted, 0) = 0 THEN 0.0 ELSE t.tp / p.predicted END AS precision,
         CASE WHEN t.support = 0 THEN 0.0 ELSE t.tp / t.support END AS recall
  FROM (SELECT label, sum(rows) AS support, sum(CASE WHEN label = prediction THEN rows ELSE 0 END) AS tp
        FROM conf GROUP BY label) t
  LEFT JOIN (SELECT prediction AS label, sum(rows) AS predicted FROM conf GROUP BY prediction) p
  USING (label)),
per_f1 AS (
  SELECT label, support, precision, recall,
         CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM per)
"""

CONFUSION_COUNTS_SQL = f"WITH {STAND_IN_ROWS_CTE} SELECT label, prediction, rows FROM conf"

CLASSIFICATION_ACCURACY_SQL = f"""
WITH {STAND_IN_ROWS_CTE}
SELECT CAST(sum(rows) AS BIGINT) AS total,
       CAST(sum(CASE WHEN label = prediction THEN rows ELSE 0 END) AS BIGINT) AS correct,
       CASE WHEN sum(rows) = 0 THEN 0.0
            ELSE sum(CASE WHEN label = prediction THEN rows ELSE 0 END) / sum(rows) END AS accuracy
FROM conf
"""

PER_LABEL_METRICS_SQL = f"""
WITH {STAND_IN_ROWS_CTE}
SELECT label, CAST(support AS BIGINT) AS support, precision, recall, f1 FROM per_f1
"""

WEIGHTED_METRICS_SQL = f"""
WITH {STAND_IN_ROWS_CTE}
SELECT sum(precision * support) / sum(support) AS weighted_precision,
       sum(recall * support) / sum(support) AS weighted_recall,
       sum(f1 * support) / sum(support) AS weighted_f1
FROM per_f1
"""

REGRESSION_RMSE_SQL = """
SELECT count(*) AS n, sqrt(avg((arr_delay_new - dep_delay_new) * (arr_delay_new - dep_delay_new))) AS rmse
FROM flight_legs WHERE arr_delay_new IS NOT NULL AND dep_delay_new IS NOT NULL
"""

METRICS_REPORT_SQL = f"""
WITH {STAND_IN_ROWS_CTE},
acc AS (SELECT sum(CASE WHEN label = prediction THEN rows ELSE 0 END) / sum(rows) AS v FROM conf),
wtd AS (SELECT sum(precision * support) / sum(support) AS wp, sum(recall * support) / sum(support) AS wr,
               sum(f1 * support) / sum(support) AS wf FROM per_f1)
SELECT 'departure_rule' AS model, CAST(NULL AS DOUBLE) AS label, 'accuracy' AS metric, v AS value FROM acc
UNION ALL SELECT 'departure_rule', NULL, 'weighted_precision', wp FROM wtd
UNION ALL SELECT 'departure_rule', NULL, 'weighted_recall', wr FROM wtd
UNION ALL SELECT 'departure_rule', NULL, 'weighted_f1', wf FROM wtd
UNION ALL SELECT 'departure_rule', label, 'precision', precision FROM per_f1
UNION ALL SELECT 'departure_rule', label, 'recall', recall FROM per_f1
UNION ALL SELECT 'departure_rule', label, 'f1', f1 FROM per_f1
UNION ALL SELECT 'departure_copy', NULL, 'rmse',
       sqrt(avg((arr_delay_new - dep_delay_new) * (arr_delay_new - dep_delay_new)))
  FROM flight_legs WHERE arr_delay_new IS NOT NULL AND dep_delay_new IS NOT NULL
"""
