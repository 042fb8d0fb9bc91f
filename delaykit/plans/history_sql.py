"""Reference SQL (DuckDB) for the leak-free mean delays."""

from delaykit.plans.feature_sql import PREPARED_ROWS_CTE

POINT_IN_TIME_DELAY_MEANS_SQL = f"""
WITH {PREPARED_ROWS_CTE},
dated AS (SELECT *, make_date(year, month, day_of_month) AS day FROM prepared),
carrier_days AS (SELECT carrier_id, day, sum(arr_delay) AS total, count(arr_delay) AS n FROM dated GROUP BY ALL),
origin_days AS (SELECT origin_id, day, sum(dep_delay) AS total, count(dep_delay) AS n FROM dated GROUP BY ALL),
carrier_prior AS (
  SELECT a.carrier_id, a.day, sum(b.total) / nullif(sum(b.n), 0) AS mean
  FROM carrier_days a LEFT JOIN carrier_days b ON b.carrier_id = a.carrier_id AND b.day < a.day GROUP BY ALL),
origin_prior AS (
  SELECT a.origin_id, a.day, sum(b.total) / nullif(sum(b.n), 0) AS mean
  FROM origin_days a LEFT JOIN origin_days b ON b.origin_id = a.origin_id AND b.day < a.day GROUP BY ALL)
SELECT record_id, review_id, carrier_id, origin_id, c.mean AS prior_arr_delay, o.mean AS prior_dep_delay,
       CASE WHEN c.mean > 0 AND c.mean <> 1 THEN ln(15) / ln(c.mean) END AS airline_mean_delay,
       CASE WHEN o.mean > 0 AND o.mean <> 1 THEN ln(15) / ln(o.mean) END AS origin_avg_dep_delay
FROM dated JOIN carrier_prior c USING (carrier_id, day) JOIN origin_prior o USING (origin_id, day)
"""

CROSS_FITTED_DELAY_MEANS_SQL = f"""
WITH {PREPARED_ROWS_CTE},
folded AS (
  SELECT p.*, CAST((l.flight_number % 5 + 5) % 5 AS INTEGER) AS fold
  FROM prepared p JOIN flight_legs l USING (record_id) WHERE p.year < 2019),
carrier_folds AS (
  SELECT a.carrier_id, a.fold, avg(b.arr_delay) AS mean
  FROM (SELECT DISTINCT carrier_id, fold FROM folded) a
  LEFT JOIN folded b ON b.carrier_id = a.carrier_id AND b.fold <> a.fold GROUP BY ALL),
origin_folds AS (
  SELECT a.origin_id, a.fold, avg(b.dep_delay) AS mean
  FROM (SELECT DISTINCT origin_id, fold FROM folded) a
  LEFT JOIN folded b ON b.origin_id = a.origin_id AND b.fold <> a.fold GROUP BY ALL)
SELECT record_id, review_id, carrier_id, origin_id, fold, c.mean AS other_arr_delay, o.mean AS other_dep_delay,
       CASE WHEN c.mean > 0 AND c.mean <> 1 THEN ln(15) / ln(c.mean) END AS airline_mean_delay,
       CASE WHEN o.mean > 0 AND o.mean <> 1 THEN ln(15) / ln(o.mean) END AS origin_avg_dep_delay
FROM folded JOIN carrier_folds c USING (carrier_id, fold) JOIN origin_folds o USING (origin_id, fold)
"""
