"""Reference SQL (DuckDB) for the reference-list jobs and the folder compaction."""

_CLEAN = "translate(trim({c}), '\"''', '')"


def _clean(c: str) -> str:
    return _CLEAN.format(c=c)


CARRIER_DIMENSION_SQL = f"""
SELECT carrier_id, {_clean('iata_code')} AS iata_code, {_clean('carrier_name')} AS carrier_name FROM carriers
"""

AIRPORT_DIMENSION_SQL = f"""
SELECT airport_id, {_clean('iata_code')} AS iata_code, {_clean('airport_name')} AS airport_name,
       {_clean('city')} AS city, {_clean('state')} AS state, {_clean('country')} AS country
FROM airports
"""

REVIEWS_SCAN_SQL = f"""
SELECT review_id, {_clean('iata_code')} AS iata_code, {_clean('carrier_name')} AS carrier_name,
       try_cast(split_part(trim(rating_text), ' ', 1) AS DOUBLE) / 5 AS rating,
       CASE WHEN trim(review_count_text) IS NULL OR trim(review_count_text) = '' THEN 0
            ELSE try_cast(replace(replace(split_part(trim(review_count_text), ' ', 1), '.', ''), ',', '')
                          AS INTEGER) END AS num_of_reviews
FROM carrier_reviews
"""

CARRIER_REVIEW_EXPORT_SQL = f"""
WITH r AS ({REVIEWS_SCAN_SQL}), c AS ({CARRIER_DIMENSION_SQL})
SELECT r.review_id, c.iata_code, c.carrier_name, r.rating, r.num_of_reviews
FROM c JOIN r ON r.iata_code = c.iata_code
"""

REVIEW_CODE_CONFLICTS_SQL = f"""
WITH r AS ({REVIEWS_SCAN_SQL}), c AS ({CARRIER_DIMENSION_SQL})
SELECT iata_code, count(*) AS review_rows, iata_code IN (SELECT iata_code FROM c) AS flown
FROM r GROUP BY iata_code HAVING count(*) >= 2
"""

CSV_COMPACT_SQL = """
WITH l AS (SELECT *, regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS folder FROM flight_csv_lines),
first_file AS (SELECT folder, min(file_name) AS file_name FROM l GROUP BY folder)
SELECT l.folder, l.line, true AS is_header
FROM l JOIN first_file f ON f.folder = l.folder AND f.file_name = l.file_name WHERE l.line_no = 1
UNION ALL
SELECT folder, line, false AS is_header FROM l WHERE line_no <> 1 AND length(line) > 10
"""
