"""Reference SQL (DuckDB) of the mart and quality jobs."""

from marquee.plans.sql_common import (
    DIM_DISTRIBUTOR_CTE, DIM_MOVIE_CTE, FACT_CTE, FIRST_TITLE_CTE, LATEST_SUCCESS_CTE, REPORT_CTE,
    SILVER_MOVIES_CTE, SILVER_REVENUE_CTE, strip,
)

SILVER_REVENUE = f"SELECT * FROM ({SILVER_REVENUE_CTE})"
LATEST_SUCCESSFUL_ATTEMPT = f"SELECT source_movie_id, attempt_id, requested_at, loaded_at FROM ({LATEST_SUCCESS_CTE})"
SILVER_MOVIES = f"SELECT * FROM ({SILVER_MOVIES_CTE})"
DIM_MOVIE = f"SELECT * FROM ({DIM_MOVIE_CTE})"
DIM_DISTRIBUTOR = f"SELECT * FROM ({DIM_DISTRIBUTOR_CTE})"
FACT_DAILY_REVENUE = f"SELECT * FROM ({FACT_CTE})"
FIRST_SOURCE_TITLE = f"SELECT * FROM ({FIRST_TITLE_CTE})"
REPORT_MOVIE_REVENUE = f"SELECT * FROM ({REPORT_CTE})"

QUALITY_DAILY = f"""
WITH s AS (
  SELECT s.*, m.k IS NULL AS unmatched
  FROM ({SILVER_REVENUE_CTE}) s
  LEFT JOIN (SELECT DISTINCT source_movie_id AS k FROM ({SILVER_MOVIES_CTE}) WHERE source_movie_id IS NOT NULL) m
    ON s.source_movie_id = m.k
)
SELECT revenue_date,
  CAST(count(*) AS BIGINT) AS row_count,
  CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,9)) AS total_revenue,
  CAST(count(*) FILTER (WHERE distributor IS NULL) AS BIGINT) AS missing_distributor_count,
  CAST(count(*) FILTER (WHERE theaters IS NULL) AS BIGINT) AS missing_theaters_count,
  CAST(count(*) FILTER (WHERE theaters = 0) AS BIGINT) AS zero_theaters_count,
  CAST(count(*) FILTER (WHERE theaters < 0) AS BIGINT) AS negative_theaters_count,
  CAST(count(*) FILTER (WHERE revenue = 0) AS BIGINT) AS zero_revenue_count,
  CAST(count(*) FILTER (WHERE revenue < 0) AS BIGINT) AS negative_revenue_count,
  CAST(count(*) FILTER (WHERE source_movie_id IS NULL) AS BIGINT) AS missing_movie_id_count,
  CAST(count(*) FILTER (WHERE unmatched) AS BIGINT) AS unmatched_movie_row_count,
  CAST(coalesce(sum(revenue) FILTER (WHERE unmatched), 0) AS DECIMAL(38,9)) AS unmatched_movie_revenue,
  CAST(coalesce(sum(revenue) FILTER (WHERE distributor IS NULL), 0) AS DECIMAL(38,9)) AS revenue_missing_distributor,
  CAST(coalesce(sum(revenue) FILTER (WHERE theaters IS NULL), 0) AS DECIMAL(38,9)) AS revenue_missing_theaters
FROM s GROUP BY revenue_date
"""


DISTRIBUTOR_QUALITY_DAILY = QUALITY_DAILY.replace("SELECT revenue_date,", "SELECT revenue_date, distributor,").replace(
    "GROUP BY revenue_date", "GROUP BY revenue_date, distributor"
)


def _layer(name: str, source: str, id_col: str, movie: bool) -> str:
    blank = f"({id_col} IS NULL OR {strip(id_col)} = '')"
    missing_movie = "count(*) FILTER (WHERE source_movie_id IS NULL)" if movie else "NULL"
    return f"""
  SELECT '{name}' AS layer, CAST(count(*) AS BIGINT) AS row_count,
    CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,9)) AS total_revenue,
    CAST(count(*) FILTER (WHERE {blank}) AS BIGINT) AS missing_id_count,
    CAST(count(*) FILTER (WHERE NOT {blank}) - count(DISTINCT CASE WHEN NOT {blank} THEN {id_col} END) AS BIGINT)
      AS duplicate_id_count,
    CAST({missing_movie} AS BIGINT) AS missing_movie_id_count
  FROM ({source})
"""


LAYERS_CTE = (
    _layer("bronze", "SELECT * FROM revenue_store", "id", False)
    + " UNION ALL " + _layer("silver", SILVER_REVENUE_CTE, "revenue_id", True)
    + " UNION ALL " + _layer("gold", FACT_CTE, "revenue_id", False)
)
LAYER_STATS = f"SELECT * FROM ({LAYERS_CTE})"

DIMENSION_KEY_INTEGRITY = f"""
SELECT 'movie' AS dimension, CAST(count(*) FILTER (WHERE movie_key IS NULL) AS BIGINT) AS null_key_count,
       CAST(count(movie_key) - count(DISTINCT movie_key) AS BIGINT) AS duplicate_key_count
FROM ({DIM_MOVIE_CTE})
UNION ALL
SELECT 'distributor', CAST(count(*) FILTER (WHERE distributor_key IS NULL) AS BIGINT),
       CAST(count(distributor_key) - count(DISTINCT distributor_key) AS BIGINT)
FROM ({DIM_DISTRIBUTOR_CTE})
"""

ENTITY_COVERAGE = f"""
SELECT CAST(count(*) AS BIGINT) AS source_movie_count,
       CAST(count(*) FILTER (WHERE matched) AS BIGINT) AS matched_movie_count,
       CAST(count(*) FILTER (WHERE NOT matched) AS BIGINT) AS unmatched_movie_count
FROM (
  SELECT s.k, s.k IN (SELECT movie_key FROM ({DIM_MOVIE_CTE}) WHERE movie_key IS NOT NULL) AS matched
  FROM (SELECT DISTINCT source_movie_id AS k FROM ({SILVER_REVENUE_CTE}) WHERE source_movie_id IS NOT NULL) s
)
"""

FACT_COVERAGE = f"""
WITH f AS (
  SELECT f.*,
    f.movie_key IS NULL OR f.movie_key NOT IN (SELECT movie_key FROM ({DIM_MOVIE_CTE}) WHERE movie_key IS NOT NULL)
      AS no_movie,
    f.distributor_key NOT IN (SELECT distributor_key FROM ({DIM_DISTRIBUTOR_CTE}) WHERE distributor_key IS NOT NULL)
      AS no_distributor
  FROM ({FACT_CTE}) f
)
SELECT CAST(count(*) FILTER (WHERE movie_key IS NULL) AS BIGINT) AS fact_missing_movie_id_count,
       CAST(count(*) FILTER (WHERE no_movie) AS BIGINT) AS fact_rows_without_movie_dimension,
       CAST(count(*) FILTER (WHERE coalesce(no_distributor, true)) AS BIGINT) AS fact_rows_without_distributor_dimension,
       CAST(coalesce(sum(revenue) FILTER (WHERE no_movie), 0) AS DECIMAL(38,9)) AS revenue_without_movie_dimension
FROM f
"""

QUALITY_SUMMARY = f"""
WITH l AS ({LAYERS_CTE}),
b AS (SELECT * FROM l WHERE layer = 'bronze'), s AS (SELECT * FROM l WHERE layer = 'silver'),
g AS (SELECT * FROM l WHERE layer = 'gold'),
d AS ({DIMENSION_KEY_INTEGRITY}),
dm AS (SELECT * FROM d WHERE dimension = 'movie'), dd AS (SELECT * FROM d WHERE dimension = 'distributor'),
e AS ({ENTITY_COVERAGE}), f AS ({FACT_COVERAGE})
SELECT b.row_count, b.total_revenue, b.missing_id_count, b.duplicate_id_count,
  s.row_count, s.total_revenue, s.missing_id_count, s.duplicate_id_count, s.missing_movie_id_count,
  g.row_count, g.total_revenue, g.missing_id_count, g.duplicate_id_count,
  dm.null_key_count, dm.duplicate_key_count, dd.null_key_count, dd.duplicate_key_count,
  e.source_movie_count, e.matched_movie_count, e.unmatched_movie_count,
  f.fact_missing_movie_id_count, f.fact_rows_without_movie_dimension, f.fact_rows_without_distributor_dimension,
  f.revenue_without_movie_dimension,
  s.row_count - b.row_count, g.row_count - s.row_count,
  CAST(s.total_revenue - b.total_revenue AS DECIMAL(38,9)), CAST(g.total_revenue - s.total_revenue AS DECIMAL(38,9)),
  CASE WHEN e.source_movie_count > 0 THEN e.matched_movie_count / e.source_movie_count END
FROM b, s, g, dm, dd, e, f
"""
