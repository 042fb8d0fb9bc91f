"""Reference SQL (DuckDB) for the report jobs."""

CARRIER_DISRUPTION_RATES_SQL = """
WITH f AS (
  SELECT c.carrier_id, f.year, f.month, f.arr_delay_new,
         CASE WHEN f.cancelled = 1 OR f.arr_delay_new IS NULL OR f.arr_delay_new > 15 THEN 1 ELSE 0 END AS label
  FROM flight_legs f JOIN carriers c
    ON translate(trim(f.op_carrier), '"''', '') = translate(trim(c.iata_code), '"''', ''))
SELECT carrier_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, count(*) AS flights,
       CAST(sum(label) AS BIGINT) AS disrupted, sum(label) / count(*) AS disruption_rate,
       avg(arr_delay_new) AS mean_arr_delay
FROM f GROUP BY carrier_id, year, month
"""

ORIGIN_HUB_LOAD_SQL = """
WITH o AS (
  SELECT f.year, f.month, f.day_of_month, a.airport_id AS origin_id, count(*) AS flights
  FROM flight_legs f JOIN airports a
    ON translate(trim(f.origin), '"''', '') = translate(trim(a.iata_code), '"''', '')
  GROUP BY f.year, f.month, f.day_of_month, a.airport_id)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(day_of_month AS INTEGER) AS day_of_month,
       origin_id, flights, flights / sum(flights) OVER (PARTITION BY year, month, day_of_month) AS share
FROM o
"""

DELAY_CAUSE_BREAKDOWN_SQL = """
WITH firsts AS (SELECT file_name, line FROM flight_csv_lines WHERE line_no = 1),
split AS (
  SELECT string_split(regexp_replace(l.line, ',+$', ''), ',') AS f FROM flight_csv_lines l
  WHERE starts_with(l.file_name, 'landing/legacy/') AND length(l.line) > 10
    AND NOT EXISTS (SELECT 1 FROM firsts h WHERE h.file_name = l.file_name AND h.line = l.line)),
delayed AS (
  SELECT trim(f[5]) AS airline, list_transform([f[1], f[2], f[3], f[4], f[18], f[23], f[27], f[28], f[29], f[30], f[31]],
         lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN TRY_CAST(trim(x) AS INTEGER) END) AS n
  FROM split WHERE len(f) = 31),
complete AS (SELECT * FROM delayed WHERE len(list_filter(n, lambda x: x IS NOT NULL)) = 11),
causes AS (
  SELECT n[1] AS year, n[2] AS month, airline,
         unnest(['air_system', 'security', 'airline', 'late_aircraft', 'weather']) AS cause, unnest(n[7:11]) AS minutes
  FROM complete)
SELECT year, month, airline, cause, CAST(sum(minutes) AS BIGINT) AS minutes FROM causes GROUP BY ALL
"""
