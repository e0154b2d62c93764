"""Reference SQL (DuckDB) of the ingestion jobs."""

from marquee.plans.sql_common import (
    FLAGGED_FEED, blank, parse_count, parse_date, parse_money, strip,
)

_ANY_BAD = "(bad_id OR bad_title OR bad_date OR bad_revenue OR bad_theaters)"

FILE_VALIDATION_CTE = f"""
  SELECT source_file, row_count, invalid_row_count, duplicate_id_count,
    CASE WHEN error IS NULL THEN 'accepted' ELSE 'rejected' END AS status, error
  FROM (
    SELECT source_file,
      CAST(sum(n) AS BIGINT) AS row_count,
      CAST(sum(bad) AS BIGINT) AS invalid_row_count,
      CAST(count(*) FILTER (WHERE id IS NOT NULL AND n > 1) AS BIGINT) AS duplicate_id_count,
      CASE WHEN sum(n) = 0 THEN 'Source is empty'
           WHEN sum(bad) > 0 THEN 'Invalid source values'
           WHEN count(*) FILTER (WHERE id IS NOT NULL AND n > 1) > 0 THEN 'Duplicate revenue IDs' END AS error
    FROM (
      SELECT source_file, id, count(*) AS n, count(*) FILTER (WHERE {_ANY_BAD}) AS bad
      FROM ({FLAGGED_FEED}) GROUP BY source_file, id
    ) GROUP BY source_file
  )
"""

REVENUE_FILE_VALIDATION = f"SELECT * FROM ({FILE_VALIDATION_CTE})"

INVALID_REVENUE_ROWS = f"""
SELECT source_file, id, date, title, revenue, theaters, distributor,
       bad_id, bad_title, bad_date, bad_revenue, bad_theaters
FROM ({FLAGGED_FEED}) WHERE {_ANY_BAD}
"""

TYPED_ROWS_CTE = f"""
  SELECT source_file, id, {parse_date('date')} AS date, title, {parse_money('revenue')} AS revenue,
         {parse_count('theaters')} AS theaters, distributor
  FROM revenue_feed
"""

TYPED_REVENUE_ROWS = f"SELECT * FROM ({TYPED_ROWS_CTE})"

SOURCE_PROFILE = f"""
SELECT source_file,
  CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(DISTINCT title) AS BIGINT) AS distinct_titles,
  min({parse_date('date')}) AS min_date,
  max({parse_date('date')}) AS max_date,
  CAST(count(*) FILTER (WHERE {blank('theaters')}) AS BIGINT) AS empty_theaters_count,
  CAST(count(*) FILTER (WHERE {strip('distributor')} = 'N/A') AS BIGINT) AS na_distributor_count
FROM revenue_feed GROUP BY source_file
"""

_ACCEPTED_TYPED = f"""
  SELECT t.*, strptime(regexp_extract(t.source_file, '([0-9]{{8}})[^/]*$', 1), '%Y%m%d')::DATE AS file_date
  FROM ({TYPED_ROWS_CTE}) t
  WHERE t.source_file IN (SELECT source_file FROM ({FILE_VALIDATION_CTE}) WHERE status = 'accepted')
"""

LATE_REVENUE_ROWS = f"""
SELECT source_file,
  CAST(count(*) FILTER (WHERE date < file_date - INTERVAL 7 DAY) AS BIGINT) AS late_row_count,
  min(date) AS earliest_date,
  CAST(coalesce(sum(revenue) FILTER (WHERE date < file_date - INTERVAL 7 DAY), 0) AS DECIMAL(38,9)) AS late_revenue
FROM ({_ACCEPTED_TYPED}) GROUP BY source_file
"""

# Every accepted row is an event of its id after the stored row; an event
# changes the row when it is the first of its id or differs from the one before.
_EVENTS = f"""
  SELECT *,
    lag(ord) OVER w IS NULL AS first_event,
    (lag(ord) OVER w IS NULL
      OR date IS DISTINCT FROM lag(date) OVER w
      OR title IS DISTINCT FROM lag(title) OVER w
      OR revenue IS DISTINCT FROM lag(revenue) OVER w
      OR theaters IS DISTINCT FROM lag(theaters) OVER w
      OR distributor IS DISTINCT FROM lag(distributor) OVER w) AS differs
  FROM (
    SELECT id, source_movie_id, date, title, revenue, theaters, distributor, loaded_at, updated_at, run_id,
           source_file, '' AS ord, true AS stored
    FROM revenue_store
    UNION ALL
    SELECT id, NULL, date, title, revenue, theaters, distributor,
           (file_date::TIMESTAMP + INTERVAL 5 HOUR) AT TIME ZONE 'UTC',
           (file_date::TIMESTAMP + INTERVAL 5 HOUR) AT TIME ZONE 'UTC',
           strftime(file_date, '%Y%m%d'), source_file, source_file, false
    FROM ({_ACCEPTED_TYPED})
  )
  WINDOW w AS (PARTITION BY id ORDER BY ord)
"""

INGEST_REVENUE_FILES = f"""
WITH e AS ({_EVENTS}),
last_row AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ord DESC) AS rn FROM e) WHERE rn = 1
),
last_change AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ord DESC) AS rn FROM e
    WHERE stored OR differs
  ) WHERE rn = 1
),
first_row AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ord) AS rn FROM e) WHERE rn = 1
)
SELECT l.id, f.source_movie_id, l.date, l.title, l.revenue, l.theaters, l.distributor, f.loaded_at,
       c.updated_at, c.run_id, c.source_file
FROM last_row l JOIN last_change c USING (id) JOIN first_row f USING (id)
"""

REVENUE_CHANGE_AUDIT = f"""
WITH e AS ({_EVENTS}),
counts AS (
  SELECT source_file,
    count(*) FILTER (WHERE first_event) AS inserted_count,
    count(*) FILTER (WHERE NOT first_event AND differs) AS updated_count,
    count(*) FILTER (WHERE NOT differs) AS unchanged_count
  FROM e WHERE NOT stored GROUP BY source_file
)
SELECT v.source_file, v.status,
  CAST(coalesce(c.inserted_count, 0) AS BIGINT) AS inserted_count,
  CAST(coalesce(c.updated_count, 0) AS BIGINT) AS updated_count,
  CAST(coalesce(c.unchanged_count, 0) AS BIGINT) AS unchanged_count
FROM ({FILE_VALIDATION_CTE}) v LEFT JOIN counts c USING (source_file)
"""

# The store is put together anew after every file, and each date is summed over it.
REVENUE_RESTATEMENTS = f"""
WITH e AS ({_EVENTS}),
files AS (SELECT DISTINCT ord FROM e UNION SELECT ''),
spans AS (SELECT id, date, revenue, ord, lead(ord) OVER (PARTITION BY id ORDER BY ord) AS next_ord FROM e),
days AS (SELECT DISTINCT date FROM e),
totals AS (
  SELECT d.date, f.ord, sum(s.revenue) AS total
  FROM days d CROSS JOIN files f
  LEFT JOIN spans s ON s.date = d.date AND s.ord <= f.ord AND (s.next_ord IS NULL OR s.next_ord > f.ord)
  GROUP BY d.date, f.ord
),
turns AS (
  SELECT *, total IS DISTINCT FROM lag(total) OVER (PARTITION BY date ORDER BY ord) AS turns FROM totals
),
versions AS (
  SELECT *, lead(ord) OVER (PARTITION BY date ORDER BY ord) AS until_file FROM turns WHERE turns
)
SELECT date AS revenue_date, row_number() OVER w AS version_no, nullif(ord, '') AS since_file, until_file,
  CAST(total AS DECIMAL(38,9)) AS total_revenue, CAST(total - lag(total) OVER w AS DECIMAL(38,9)) AS revenue_change
FROM versions WHERE total IS NOT NULL WINDOW w AS (PARTITION BY date ORDER BY ord)
"""

STORE_CONTRACT_CHECK = """
SELECT 'revenue_store' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count FROM (
  SELECT count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE date IS NULL) AS date,
         count(*) FILTER (WHERE title IS NULL) AS title, count(*) FILTER (WHERE revenue IS NULL) AS revenue,
         count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at,
         count(*) FILTER (WHERE updated_at IS NULL) AS updated_at
  FROM revenue_store
) UNPIVOT (null_count FOR column_name IN (id, date, title, revenue, loaded_at, updated_at))
UNION ALL
SELECT 'fetch_attempts', column_name, CAST(null_count AS BIGINT) FROM (
  SELECT count(*) FILTER (WHERE attempt_id IS NULL) AS attempt_id,
         count(*) FILTER (WHERE batch_id IS NULL) AS batch_id,
         count(*) FILTER (WHERE run_id IS NULL) AS run_id,
         count(*) FILTER (WHERE source_movie_id IS NULL) AS source_movie_id
  FROM fetch_attempts
) UNPIVOT (null_count FOR column_name IN (attempt_id, batch_id, run_id, source_movie_id))
"""
