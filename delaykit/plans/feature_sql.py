"""Reference SQL (DuckDB dialect) stating what the feature jobs return.

The statements run over views named after the input tables (flight_legs,
carriers, airports, carrier_reviews). The tests compare each job with its
statement; they are a second, independent statement of the rules.
"""

# Cleaned reference lists and the prepared flight rows shared by the statements below.
PREPARED_ROWS_CTE = """
carrier_dim AS (
  SELECT carrier_id, translate(trim(iata_code), '"''', '') AS code FROM carriers),
airport_dim AS (
  SELECT airport_id, translate(trim(iata_code), '"''', '') AS code FROM airports),
review_rows AS (
  SELECT review_id, translate(trim(iata_code), '"''', '') AS code,
         try_cast(split_part(trim(rating_text), ' ', 1) AS DOUBLE) / 5 AS rating,
         CASE WHEN trim(review_count_text) IS NULL OR trim(review_count_text) = '' THEN 0
              ELSE try_cast(replace(replace(split_part(trim(review_count_text), ' ', 1), '.', ''), ',', '')
                            AS INTEGER) END AS num_of_reviews
  FROM carrier_reviews),
prepared AS (
  SELECT f.record_id, r.review_id, f.year, f.month, f.day_of_month, f.day_of_week,
         c.carrier_id, o.airport_id AS origin_id, o.code AS origin_code, d.airport_id AS dest_id,
         CASE WHEN f.cancelled = 1 OR f.arr_delay_new IS NULL OR f.arr_delay_new > 15
              THEN 1.0 ELSE 0.0 END AS label,
         f.distance, f.arr_delay_new AS arr_delay, f.dep_delay_new AS dep_delay,
         r.rating AS airline_rating, r.num_of_reviews AS num_of_airline_reviews
  FROM flight_legs f
  JOIN carrier_dim c ON translate(trim(f.op_carrier), '"''', '') = c.code
  JOIN airport_dim o ON translate(trim(f.origin), '"''', '') = o.code
  JOIN airport_dim d ON translate(trim(f.dest), '"''', '') = d.code
  JOIN review_rows r ON translate(trim(f.op_carrier), '"''', '') = r.code
  WHERE f.distance IS NOT NULL AND f.diverted <> 1),
daily AS (
  SELECT year, month, day_of_month, origin_id, origin_code, count(*) AS flights_count
  FROM prepared GROUP BY year, month, day_of_month, origin_id, origin_code),
carrier_means AS (
  SELECT carrier_id, count(*) AS n_rows, count(arr_delay) AS n_values, avg(arr_delay) AS mean_delay
  FROM prepared WHERE year < 2019 GROUP BY carrier_id),
origin_means AS (
  SELECT origin_id, count(*) AS n_rows, count(dep_delay) AS n_values, avg(dep_delay) AS mean_delay
  FROM prepared WHERE year < 2019 GROUP BY origin_id)
"""


def _scaled(mean: str) -> str:
    return f"CASE WHEN {mean} > 0 AND {mean} <> 1 THEN ln(15) / ln({mean}) END"


def _feature_select(where: str, carrier_mean: str = "cm.mean_delay",
                    origin_mean: str = "om.mean_delay", join: str = "JOIN") -> str:
    return f"""
WITH {PREPARED_ROWS_CTE}
SELECT p.record_id, p.review_id,
       concat(p.day_of_month, '-', p.month, '-', p.year, '/', p.origin_id, '-', p.origin_code) AS date_origin_id,
       CAST(p.month AS INTEGER) AS month, CAST(p.day_of_month AS INTEGER) AS day_of_month,
       CAST(p.day_of_week AS INTEGER) AS day_of_week,
       p.carrier_id, p.origin_id, p.dest_id, p.label, p.distance, p.arr_delay, p.dep_delay,
       p.airline_rating, p.num_of_airline_reviews, dl.flights_count,
       {_scaled(carrier_mean)} AS airline_mean_delay,
       {_scaled(origin_mean)} AS origin_avg_dep_delay
FROM prepared p
JOIN daily dl USING (year, month, day_of_month, origin_id)
{join} carrier_means cm ON cm.carrier_id = p.carrier_id
{join} origin_means om ON om.origin_id = p.origin_id
WHERE {where}
"""


TRAINING_FEATURES_SQL = _feature_select("p.year < 2019")

SCORING_FEATURES_SQL = _feature_select("p.year = 2019")

SCORING_FEATURES_WITH_FALLBACK_SQL = _feature_select(
    "p.year = 2019",
    carrier_mean="coalesce(cm.mean_delay, (SELECT avg(arr_delay) FROM prepared WHERE year < 2019))",
    origin_mean="coalesce(om.mean_delay, (SELECT avg(dep_delay) FROM prepared WHERE year < 2019))",
    join="LEFT JOIN")

DAILY_ORIGIN_TRAFFIC_SQL = f"""
WITH {PREPARED_ROWS_CTE}
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(day_of_month AS INTEGER) AS day_of_month, origin_id,
       concat(day_of_month, '-', month, '-', year, '/', origin_id, '-', origin_code) AS date_origin_id,
       flights_count
FROM daily
"""

CARRIER_MEAN_DELAY_SQL = f"""
WITH {PREPARED_ROWS_CTE}
SELECT carrier_id, n_rows, n_values, mean_delay, {_scaled('mean_delay')} AS scaled FROM carrier_means
"""

ORIGIN_MEAN_DELAY_SQL = f"""
WITH {PREPARED_ROWS_CTE}
SELECT origin_id, n_rows, n_values, mean_delay, {_scaled('mean_delay')} AS scaled FROM origin_means
"""

MATERIALIZED_DELAY_MEANS_SQL = f"""
WITH {PREPARED_ROWS_CTE}
SELECT 'carrier' AS entity, carrier_id AS entity_id, mean_delay FROM carrier_means
UNION ALL
SELECT 'origin' AS entity, origin_id AS entity_id, mean_delay FROM origin_means
"""

FLIGHT_LABELS_SQL = """
SELECT record_id,
       CASE WHEN cancelled = 1 OR arr_delay_new IS NULL OR arr_delay_new > 15 THEN 1.0 ELSE 0.0 END AS label,
       arr_delay_new AS target, arr_delay_new IS NOT NULL AS has_target
FROM flight_legs
"""

FLIGHT_REJECTS_SQL = """
WITH f AS (
  SELECT record_id, distance, diverted,
         translate(trim(op_carrier), '"''', '') AS cc,
         translate(trim(origin), '"''', '') AS oc,
         translate(trim(dest), '"''', '') AS dc
  FROM flight_legs),
cc AS (SELECT DISTINCT translate(trim(iata_code), '"''', '') AS code FROM carriers),
ac AS (SELECT DISTINCT translate(trim(iata_code), '"''', '') AS code FROM airports),
rc AS (SELECT DISTINCT translate(trim(iata_code), '"''', '') AS code FROM carrier_reviews),
judged AS (
  SELECT record_id,
         CASE WHEN distance IS NULL THEN 'null_distance'
              WHEN cc NOT IN (SELECT code FROM cc) THEN 'unknown_carrier'
              WHEN oc NOT IN (SELECT code FROM ac) THEN 'unknown_origin'
              WHEN dc NOT IN (SELECT code FROM ac) THEN 'unknown_dest'
              WHEN cc NOT IN (SELECT code FROM rc) THEN 'no_review'
              WHEN diverted = 1 THEN 'diverted' END AS reason
  FROM f)
SELECT record_id, reason FROM judged WHERE reason IS NOT NULL
"""

CODE_MAPPING_AUDIT_SQL = """
WITH raw AS (
  SELECT 'carrier' AS role, op_carrier AS raw_code FROM flight_legs
  UNION ALL SELECT 'origin', origin FROM flight_legs
  UNION ALL SELECT 'dest', dest FROM flight_legs),
counted AS (SELECT role, raw_code, count(*) AS rows FROM raw GROUP BY role, raw_code),
ids AS (
  SELECT 'carrier' AS role, translate(trim(iata_code), '"''', '') AS code, carrier_id AS mapped_id FROM carriers
  UNION ALL SELECT 'origin', translate(trim(iata_code), '"''', ''), airport_id FROM airports
  UNION ALL SELECT 'dest', translate(trim(iata_code), '"''', ''), airport_id FROM airports)
SELECT c.role, c.raw_code, translate(trim(c.raw_code), '"''', '') AS clean_code, i.mapped_id, c.rows
FROM counted c LEFT JOIN ids i ON i.role = c.role AND i.code = translate(trim(c.raw_code), '"''', '')
"""
