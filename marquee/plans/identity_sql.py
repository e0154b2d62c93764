"""Reference SQL (DuckDB) of the identity jobs."""

from marquee.plans.sql_common import movie_key

IDENTITIES_CTE = f"""
  SELECT title AS source_title, {movie_key('title', 'date', 'distributor')} AS source_movie_id,
         date AS first_revenue_date, distributor AS first_distributor
  FROM (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY date, id) AS rn
    FROM revenue_store WHERE title IS NOT NULL
  ) WHERE rn = 1
"""

MOVIE_IDENTITIES = f"SELECT * FROM ({IDENTITIES_CTE})"

IDENTITY_KEY_COLLISIONS = f"""
SELECT source_movie_id, CAST(count(DISTINCT (source_title, first_revenue_date, first_distributor)) AS BIGINT)
       AS identity_count
FROM (
  SELECT source_movie_id, source_title, first_revenue_date, first_distributor FROM ({IDENTITIES_CTE})
  UNION ALL
  SELECT source_movie_id, source_title, first_revenue_date, first_distributor FROM fetch_control
) GROUP BY source_movie_id
HAVING count(DISTINCT (source_title, first_revenue_date, first_distributor)) > 1
"""

STAMP_MOVIE_KEYS = f"""
SELECT s.id, coalesce(i.source_movie_id, s.source_movie_id) AS source_movie_id, s.date, s.title, s.revenue,
       s.theaters, s.distributor, s.loaded_at, s.updated_at, s.run_id, s.source_file
FROM revenue_store s LEFT JOIN ({IDENTITIES_CTE}) i ON s.title = i.source_title
"""

REGISTER_MOVIES = f"""
SELECT c.source_movie_id, c.source_title,
  CASE WHEN i.source_movie_id IS NOT NULL AND c.status = 'pending' AND c.attempt_count = 0
       THEN i.first_revenue_date ELSE c.first_revenue_date END AS first_revenue_date,
  c.first_distributor,
  CASE WHEN i.source_movie_id IS NOT NULL AND c.status = 'pending' AND c.attempt_count = 0
       THEN CAST(year(i.first_revenue_date) AS BIGINT) ELSE c.estimated_release_year END AS estimated_release_year,
  c.last_requested_year, c.matched_imdb_id, c.status, c.attempt_count, c.last_attempt_at, c.last_success_at,
  c.http_status, c.last_error, c.next_retry_at, c.last_attempt_id, c.active_batch_id, c.claimed_at
FROM fetch_control c LEFT JOIN ({IDENTITIES_CTE}) i USING (source_movie_id)
UNION ALL
SELECT i.source_movie_id, i.source_title, i.first_revenue_date, i.first_distributor,
  CAST(year(i.first_revenue_date) AS BIGINT), NULL, NULL, 'pending', CAST(0 AS BIGINT), NULL, NULL, NULL, NULL,
  NULL, NULL, NULL, NULL
FROM ({IDENTITIES_CTE}) i
WHERE i.source_movie_id NOT IN (SELECT source_movie_id FROM fetch_control WHERE source_movie_id IS NOT NULL)
"""

ORPHANED_CONTROL_ROWS = """
SELECT c.source_movie_id, c.source_title, c.status, c.attempt_count,
  EXISTS (SELECT 1 FROM revenue_store s WHERE s.title = c.source_title) AS title_in_store
FROM fetch_control c
WHERE NOT EXISTS (SELECT 1 FROM revenue_store s WHERE s.source_movie_id = c.source_movie_id)
"""

SEPARATE_REMAKES = f"""
WITH r AS (
  SELECT *, coalesce(date - lag(date) OVER (PARTITION BY title ORDER BY date, id) > 3650, true) AS begins
  FROM revenue_store WHERE title IS NOT NULL
), numbered AS (
  SELECT *, CAST(count(*) FILTER (WHERE begins) OVER (PARTITION BY title ORDER BY date, id) AS BIGINT) AS movie_no FROM r
), firsts AS (
  SELECT * FROM numbered WHERE begins
), sums AS (
  SELECT title, movie_no, max(date) AS last_revenue_date, count(*) AS row_count, CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue
  FROM numbered GROUP BY title, movie_no
)
SELECT f.title AS source_title, f.movie_no, {movie_key('f.title', 'f.date', 'f.distributor')} AS source_movie_id,
  f.date AS first_revenue_date, f.distributor AS first_distributor, CAST(year(f.date) AS BIGINT) AS estimated_release_year,
  s.last_revenue_date, s.row_count, s.revenue
FROM firsts f JOIN sums s USING (title, movie_no)
"""
