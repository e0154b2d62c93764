"""Reference SQL (DuckDB) of the enrichment jobs."""

from marquee.plans.sql_common import NOW_SQL, PROVIDER_KEY_SQL, utc_date

# Redacted body, JSON-object test and classification of a provider answer held
# in columns status, body_text, transport and req_year.
_REDACTED = f"replace(body_text, {PROVIDER_KEY_SQL}, '[REDACTED]')"
_IS_OBJECT = f"coalesce(json_type(try_cast({_REDACTED} AS JSON)) = 'OBJECT', false)"

_CLASSIFIED = f"""
  SELECT *,
    CASE
      WHEN transport THEN 'retry_pending'
      WHEN status = 429 OR contains(lower(err), 'limit') THEN 'quota_exceeded'
      WHEN status IN (401, 403) OR contains(lower(err), 'api key') THEN 'configuration_error'
      WHEN status IS NULL OR status <> 200 THEN 'retry_pending'
      WHEN resp = 'True' AND coalesce(imdb, '') <> '' AND typ = 'movie' AND yr = CAST(req_year AS VARCHAR)
        THEN 'succeeded'
      WHEN resp = 'True' THEN 'needs_review'
      WHEN lower(regexp_replace(err, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) = 'movie not found!' THEN 'not_found'
      ELSE 'retry_pending' END AS outcome,
    CASE
      WHEN transport THEN 'OMDb connection failure or timeout'
      WHEN status = 429 OR contains(lower(err), 'limit') THEN nullif(err, '')
      WHEN status IN (401, 403) OR contains(lower(err), 'api key') THEN nullif(err, '')
      WHEN status IS NULL OR status <> 200 THEN coalesce(nullif(err, ''), 'HTTP ' || CAST(status AS VARCHAR))
      WHEN resp = 'True' THEN nullif(err, '')
      WHEN lower(regexp_replace(err, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) = 'movie not found!'
        THEN nullif(err, '')
      ELSE coalesce(nullif(err, ''), 'Invalid OMDb response') END AS error_message
  FROM (
    SELECT *,
      coalesce(json_extract_string(payload, '$.Error'), '') AS err,
      json_extract_string(payload, '$.Response') AS resp,
      json_extract_string(payload, '$.imdbID') AS imdb,
      json_extract_string(payload, '$.Type') AS typ,
      json_extract_string(payload, '$.Year') AS yr
    FROM (SELECT *, CASE WHEN {_IS_OBJECT} THEN {_REDACTED} END AS payload FROM __answers)
  )
"""


def _classified(answers: str) -> str:
    return _CLASSIFIED.replace("__answers", f"({answers})")


CLASSIFY_PROVIDER_RESPONSES = "SELECT title, year, outcome, error_message FROM (" + _classified(
    "SELECT *, http_status AS status, body AS body_text, transport_error AS transport, year AS req_year "
    "FROM provider_responses"
) + ")"

REDACT_PROVIDER_BODIES = f"""
SELECT title, year, is_object, coalesce(contains(body, {PROVIDER_KEY_SQL}), false) AS had_credential,
       CASE WHEN is_object THEN redacted END AS payload
FROM (SELECT *, {_IS_OBJECT.replace('body_text', 'body')} AS is_object,
             {_REDACTED.replace('body_text', 'body')} AS redacted FROM provider_responses)
"""

ELIGIBLE_CTE = f"""
  SELECT * FROM fetch_control
  WHERE status IN ('pending', 'retry_pending') AND last_success_at IS NULL
    AND (next_retry_at IS NULL OR next_retry_at <= {NOW_SQL})
"""

ELIGIBLE_WORK = f"""
SELECT source_movie_id, source_title, estimated_release_year, status, next_retry_at FROM ({ELIGIBLE_CTE})
"""

_NOT_FOUND_BODY = """'{"Response":"False","Error":"Movie not found!"}'"""


def _lookup(entities: str, year: str, attempt_no: int) -> str:
    answers = f"""
      SELECT e.*, {attempt_no} AS attempt_no, {year} AS req_year,
        CASE WHEN p.title IS NULL THEN 200 ELSE p.http_status END AS status,
        CASE WHEN p.title IS NULL THEN {_NOT_FOUND_BODY} ELSE p.body END AS body_text,
        CASE WHEN p.title IS NULL THEN false ELSE p.transport_error END AS transport
      FROM ({entities}) e
      LEFT JOIN (SELECT DISTINCT ON (title, year) * FROM provider_responses) p
        ON p.title = e.source_title AND p.year = {year}
    """
    return _classified(answers)


_FIRST = _lookup("SELECT source_movie_id, source_title, estimated_release_year FROM (__entities)",
                 "e.estimated_release_year", 1)
_SECOND = _lookup("SELECT source_movie_id, source_title, estimated_release_year FROM (__first) "
                  "WHERE outcome = 'not_found'", "e.estimated_release_year - 1", 2)

LOOKUP_TEMPLATE = f"""
  WITH first AS ({_FIRST}), second AS ({_SECOND.replace('__first', 'first')})
  SELECT source_movie_id, CAST(attempt_no AS BIGINT) AS attempt_no, source_title AS requested_title,
         CAST(req_year AS BIGINT) AS requested_year, CAST(status AS BIGINT) AS http_status, outcome, error_message,
         outcome <> 'not_found' AS is_final
  FROM first
  UNION ALL
  SELECT source_movie_id, CAST(attempt_no AS BIGINT), source_title, CAST(req_year AS BIGINT), CAST(status AS BIGINT),
         outcome, error_message, true
  FROM second
"""

PROVIDER_LOOKUP = LOOKUP_TEMPLATE.replace("__entities", ELIGIBLE_CTE)

_SPEND = "coalesce(CASE WHEN status = 'loaded' THEN requests_used ELSE reserved_requests END, 0)"

BUDGET_BY_RUN = f"""
WITH b AS (SELECT *, {_SPEND} AS spend, {utc_date('created_at')} AS day FROM fetch_batches),
runs AS (SELECT run_id, CAST(sum(spend) AS BIGINT) AS run_spent, min({utc_date('created_at')}) AS run_day
         FROM b GROUP BY run_id),
days AS (SELECT day, sum(spend) AS day_spent FROM b WHERE day IS NOT NULL GROUP BY day)
SELECT run_id, run_day, run_spent, CAST(coalesce(day_spent, 0) AS BIGINT) AS day_spent,
  CAST(least(900 - coalesce(day_spent, 0), 900 - run_spent) AS BIGINT) AS remaining,
  CAST(least(50, greatest(trunc(least(900 - coalesce(day_spent, 0), 900 - run_spent) / 2), 0)) AS BIGINT)
    AS claim_limit
FROM runs LEFT JOIN days ON runs.run_day = days.day
"""

CLAIM_BATCH = f"""
WITH budget AS (
  SELECT least(900 - coalesce(sum({_SPEND}) FILTER (WHERE {utc_date('created_at')} = DATE '2024-02-01'), 0),
               900 - coalesce(sum({_SPEND}) FILTER (WHERE run_id = 'run_manual'), 0)) AS remaining,
         count(*) FILTER (WHERE batch_id = 'omdb_run_manual_0') AS known
  FROM fetch_batches
),
lim AS (SELECT CASE WHEN known > 0 THEN 0 ELSE least(50, greatest(trunc(remaining / 2), 0)) END AS n FROM budget)
SELECT source_movie_id, source_title, estimated_release_year FROM (
  SELECT *, row_number() OVER (ORDER BY source_movie_id) AS rn FROM ({ELIGIBLE_CTE})
) WHERE rn <= (SELECT n FROM lim)
"""

BACKLOG_STATUS = """
SELECT CASE WHEN open_count > 0 THEN 'partial' ELSE 'succeeded' END AS run_status, open_count FROM (
  SELECT CAST(count(*) FILTER (WHERE status IN ('pending', 'retry_pending', 'in_progress')) AS BIGINT) AS open_count
  FROM fetch_control
)
"""

BATCH_SPEND_DAILY = f"""
SELECT {utc_date('created_at')} AS batch_date,
  CAST(count(*) AS BIGINT) AS batch_count,
  CAST(count(*) FILTER (WHERE status = 'loaded') AS BIGINT) AS loaded_count,
  CAST(coalesce(sum(reserved_requests), 0) AS BIGINT) AS reserved,
  CAST(coalesce(sum(requests_used) FILTER (WHERE status = 'loaded'), 0) AS BIGINT) AS used,
  CAST(coalesce(sum({_SPEND}), 0) AS BIGINT) AS spend
FROM fetch_batches WHERE created_at IS NOT NULL GROUP BY 1
"""

WORK_QUEUE_STATUS = f"""
SELECT status,
  CAST(count(*) AS BIGINT) AS entity_count,
  CAST(coalesce(sum(attempt_count), 0) AS BIGINT) AS attempt_total,
  CAST(count(active_batch_id) AS BIGINT) AS claimed_count,
  CAST(count(*) FILTER (WHERE status IN ('pending', 'retry_pending') AND last_success_at IS NULL
        AND (next_retry_at IS NULL OR next_retry_at <= {NOW_SQL})) AS BIGINT) AS due_count,
  CAST(count(last_success_at) AS BIGINT) AS ever_succeeded_count
FROM fetch_control GROUP BY status
"""

ENRICHMENT_OUTCOMES_DAILY = f"""
SELECT {utc_date('requested_at')} AS attempt_date, outcome,
  CAST(count(*) AS BIGINT) AS attempt_count,
  CAST(count(*) FILTER (WHERE is_final) AS BIGINT) AS final_count,
  CAST(count(DISTINCT source_movie_id) AS BIGINT) AS entity_count,
  CAST(count(*) FILTER (WHERE http_status IS NOT NULL AND http_status <> 200) AS BIGINT) AS http_error_count
FROM fetch_attempts GROUP BY 1, 2
"""

INTEGRITY_CTE = """
  SELECT b.batch_id,
    CAST(coalesce(r.row_count, 0) AS BIGINT) AS row_count,
    b.requests_used,
    CAST(coalesce(r.row_count, 0) - coalesce(r.ids, 0) AS BIGINT) AS duplicate_attempt_ids,
    CAST(coalesce(r.unassigned, 0) AS BIGINT) AS unassigned_attempts,
    CAST(coalesce(f.bad, 0) AS BIGINT) AS bad_final_entities
  FROM (SELECT batch_id, requests_used FROM fetch_batches WHERE status IN ('ready', 'loading')) b
  LEFT JOIN (
    SELECT a.batch_id, count(*) AS row_count, count(DISTINCT a.attempt_id) AS ids,
      count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM fetch_control c
        WHERE c.source_movie_id = a.source_movie_id AND c.active_batch_id = a.batch_id)) AS unassigned
    FROM batch_attempts a GROUP BY a.batch_id
  ) r USING (batch_id)
  LEFT JOIN (
    SELECT batch_id, count(*) AS bad FROM (
      SELECT batch_id, source_movie_id FROM batch_attempts GROUP BY batch_id, source_movie_id
      HAVING count(*) FILTER (WHERE is_final) <> 1
    ) GROUP BY batch_id
  ) f USING (batch_id)
"""

BATCH_INTEGRITY_VIOLATIONS = f"""
SELECT *, coalesce(row_count = requests_used AND duplicate_attempt_ids = 0 AND unassigned_attempts = 0
                   AND bad_final_entities = 0, false) AS valid
FROM ({INTEGRITY_CTE})
"""

_VALID_ROWS = f"""
  SELECT a.*, b.file_uri FROM batch_attempts a JOIN fetch_batches b USING (batch_id)
  WHERE a.batch_id IN (SELECT batch_id FROM ({BATCH_INTEGRITY_VIOLATIONS}) WHERE valid)
"""

APPEND_ATTEMPT_LOG = f"""
SELECT * FROM fetch_attempts
UNION ALL
SELECT attempt_id, batch_id, run_id, source_movie_id, requested_title, requested_year, requested_at, http_status,
       error_message, payload, outcome, is_final, {NOW_SQL}, file_uri
FROM ({_VALID_ROWS}) v
WHERE NOT EXISTS (SELECT 1 FROM fetch_attempts l WHERE l.attempt_id = v.attempt_id)
"""

FINALIZE_BATCH = f"""
WITH v AS ({_VALID_ROWS}),
fin AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY batch_id, source_movie_id) AS n FROM v) WHERE is_final
),
closing AS (SELECT batch_id FROM ({BATCH_INTEGRITY_VIOLATIONS}) WHERE valid)
SELECT c.source_movie_id, c.source_title, c.first_revenue_date, c.first_distributor, c.estimated_release_year,
  CASE WHEN f.source_movie_id IS NOT NULL THEN f.requested_year ELSE c.last_requested_year END,
  CASE WHEN f.outcome = 'succeeded' THEN json_extract_string(f.payload, '$.imdbID') ELSE c.matched_imdb_id END,
  CASE WHEN f.source_movie_id IS NOT NULL
       THEN CASE WHEN f.outcome IN ('quota_exceeded', 'configuration_error') THEN 'retry_pending' ELSE f.outcome END
       WHEN c.active_batch_id IN (SELECT batch_id FROM closing) THEN 'retry_pending'
       ELSE c.status END AS status,
  CASE WHEN f.source_movie_id IS NOT NULL THEN c.attempt_count + f.n ELSE c.attempt_count END,
  CASE WHEN f.source_movie_id IS NOT NULL THEN f.requested_at ELSE c.last_attempt_at END,
  CASE WHEN f.outcome = 'succeeded' THEN f.requested_at ELSE c.last_success_at END,
  CASE WHEN f.source_movie_id IS NOT NULL THEN f.http_status ELSE c.http_status END,
  CASE WHEN f.source_movie_id IS NOT NULL THEN f.error_message ELSE c.last_error END,
  CASE WHEN f.source_movie_id IS NOT NULL THEN
         CASE WHEN f.outcome IN ('quota_exceeded', 'configuration_error') THEN {NOW_SQL} + INTERVAL 24 HOUR
              WHEN f.outcome = 'retry_pending' THEN {NOW_SQL} + INTERVAL 1 HOUR END
       WHEN c.active_batch_id IN (SELECT batch_id FROM closing) THEN {NOW_SQL} + INTERVAL 24 HOUR
       ELSE c.next_retry_at END AS next_retry_at,
  CASE WHEN f.source_movie_id IS NOT NULL THEN f.attempt_id ELSE c.last_attempt_id END,
  CASE WHEN f.source_movie_id IS NOT NULL OR c.active_batch_id IN (SELECT batch_id FROM closing) THEN NULL
       ELSE c.active_batch_id END,
  CASE WHEN f.source_movie_id IS NOT NULL OR c.active_batch_id IN (SELECT batch_id FROM closing) THEN NULL
       ELSE c.claimed_at END
FROM fetch_control c LEFT JOIN fin f USING (source_movie_id)
"""
