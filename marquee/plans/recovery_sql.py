"""Reference SQL (DuckDB) of the jobs that repair the enrichment state."""

from marquee.plans.enrich_sql import FINALIZE_BATCH
from marquee.plans.identity_sql import IDENTITIES_CTE
from marquee.plans.sql_common import SILVER_MOVIES_CTE, strip

REBUILD_WORK_QUEUE = f"""
WITH f AS (
  SELECT * FROM revenue_store WHERE source_movie_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_movie_id ORDER BY date, id) = 1
),
l AS (
  SELECT * FROM fetch_attempts WHERE is_final
  QUALIFY row_number() OVER (PARTITION BY source_movie_id ORDER BY requested_at DESC NULLS LAST, attempt_id DESC) = 1
),
a AS (
  SELECT source_movie_id, count(*) AS n, max(requested_title) AS title, max(requested_year) AS year
  FROM fetch_attempts GROUP BY source_movie_id
),
m AS (SELECT source_movie_id FROM f UNION SELECT source_movie_id FROM a)
SELECT m.source_movie_id, CASE WHEN f.id IS NULL THEN a.title ELSE f.title END, f.date, f.distributor,
  CASE WHEN f.id IS NULL THEN a.year ELSE year(f.date) END, l.requested_year, s.imdb_id,
  CASE WHEN l.attempt_id IS NULL THEN 'pending'
       WHEN l.outcome IN ('quota_exceeded', 'configuration_error') THEN 'retry_pending' ELSE l.outcome END,
  coalesce(a.n, 0), l.requested_at, s.omdb_fetched_at, l.http_status, l.error_message,
  CASE WHEN l.outcome IN ('quota_exceeded', 'configuration_error') THEN l.loaded_at + INTERVAL 24 HOUR
       WHEN l.outcome = 'retry_pending' THEN l.loaded_at + INTERVAL 1 HOUR END,
  l.attempt_id, NULL, NULL
FROM m LEFT JOIN f USING (source_movie_id) LEFT JOIN l USING (source_movie_id) LEFT JOIN a USING (source_movie_id)
LEFT JOIN ({SILVER_MOVIES_CTE}) s USING (source_movie_id)
"""

_QUEUE_COLUMNS = """source_movie_id, source_title, first_revenue_date, first_distributor, estimated_release_year,
  last_requested_year, matched_imdb_id, status, attempt_count, last_attempt_at, last_success_at, http_status, last_error,
  next_retry_at, last_attempt_id, active_batch_id, claimed_at"""

MIGRATE_MOVIE_KEYS = f"""
WITH q({_QUEUE_COLUMNS}) AS ({FINALIZE_BATCH}),
k AS (
  SELECT q.* REPLACE (
      CASE WHEN i.source_title IS NULL THEN q.first_revenue_date ELSE i.first_revenue_date END AS first_revenue_date,
      CASE WHEN i.source_title IS NULL THEN q.first_distributor ELSE i.first_distributor END AS first_distributor,
      CASE WHEN q.status = 'in_progress' THEN 'retry_pending' ELSE q.status END AS status,
      NULL AS active_batch_id, NULL AS claimed_at),
    coalesce(i.source_movie_id, q.source_movie_id) AS new_id
  FROM q LEFT JOIN ({IDENTITIES_CTE}) i ON q.source_title = i.source_title
  QUALIFY row_number() OVER (PARTITION BY new_id
    ORDER BY q.last_success_at DESC NULLS LAST, q.last_attempt_at DESC NULLS LAST, q.source_movie_id) = 1
)
SELECT * EXCLUDE (new_id) REPLACE (new_id AS source_movie_id) FROM k
"""

_VARIANT = f"lower(regexp_replace({strip('source_title')}, '[\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]+', ' ', 'g'))"

CONSOLIDATE_MOVIES = f"""
WITH RECURSIVE movies AS ({SILVER_MOVIES_CTE}),
titles AS (
  SELECT source_movie_id AS id, title AS source_title FROM revenue_store WHERE source_movie_id IS NOT NULL
  UNION SELECT source_movie_id, source_title FROM movies
),
labels AS (
  SELECT DISTINCT id, 't' || {_VARIANT} AS label FROM titles WHERE {strip('source_title')} <> ''
  UNION SELECT source_movie_id, 'i' || imdb_id FROM movies WHERE {strip('imdb_id')} NOT IN ('', 'N/A')
),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM labels a JOIN labels b USING (label) WHERE a.id <> b.id),
reached(id, other) AS (
  SELECT DISTINCT id, id FROM titles
  UNION SELECT r.id, l.b FROM reached r JOIN links l ON r.other = l.a
),
roots AS (SELECT id, min(other) AS root FROM reached GROUP BY id),
sums AS (
  SELECT r.id, r.root, coalesce(sum(s.revenue), 0) AS revenue
  FROM roots r LEFT JOIN revenue_store s ON s.source_movie_id = r.id GROUP BY r.id, r.root
)
SELECT id, root, count(*) OVER g, revenue, sum(revenue) OVER g FROM sums WINDOW g AS (PARTITION BY root)
"""
