"""Reference SQL (DuckDB) of the dashboard jobs."""

from marquee.plans.sql_common import PERIOD_SQL, REPORT_CTE, clean_distributor

REVENUE_TREND_MONTHLY = f"""
SELECT date_trunc('month', revenue_date)::DATE AS month, CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue,
  CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT movie_key) AS BIGINT) AS movie_count,
  CAST(count(DISTINCT distributor_name) AS BIGINT) AS distributor_count
FROM ({REPORT_CTE}) GROUP BY 1
"""

REVENUE_TREND_DAILY = f"""
SELECT revenue_date, CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(DISTINCT movie_key) AS BIGINT) AS movie_count
FROM ({REPORT_CTE}) WHERE revenue_date BETWEEN {PERIOD_SQL} GROUP BY 1
"""

MOVIE_RANKING = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, movie_key ASC NULLS LAST) AS BIGINT) AS rank,
       movie_key, movie_title, revenue
FROM (
  SELECT movie_key, any_value(movie_title) AS movie_title, CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue
  FROM ({REPORT_CTE}) WHERE revenue_date BETWEEN {PERIOD_SQL} GROUP BY movie_key
) ORDER BY rank LIMIT 10
"""

DISTRIBUTOR_RANKING = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, distributor_name ASC) AS BIGINT) AS rank,
       distributor_name, revenue
FROM (
  SELECT distributor_name, CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue
  FROM ({REPORT_CTE}) WHERE revenue_date BETWEEN {PERIOD_SQL} GROUP BY distributor_name
) ORDER BY rank LIMIT 10
"""

TOP_MOVIES_BY_MONTH = f"""
SELECT month, rank, movie_key, movie_title, revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, movie_key ASC NULLS LAST) AS BIGINT)
         AS rank
  FROM (
    SELECT date_trunc('month', revenue_date)::DATE AS month, movie_key, any_value(movie_title) AS movie_title,
           CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue
    FROM ({REPORT_CTE}) GROUP BY 1, 2
  )
) WHERE rank <= 5
"""

DISTRIBUTOR_MONTHLY_SHARE = f"""
SELECT month, distributor_name, revenue,
  CASE WHEN sum(revenue) OVER (PARTITION BY month) <> 0
       THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE) END AS share
FROM (
  SELECT date_trunc('month', revenue_date)::DATE AS month, distributor_name,
         CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue
  FROM ({REPORT_CTE}) GROUP BY 1, 2
)
"""

MOVIE_CUMULATIVE_REVENUE = f"""
SELECT movie_key, revenue_date, daily_revenue,
  CAST(sum(daily_revenue) OVER (PARTITION BY movie_key ORDER BY revenue_date) AS DECIMAL(38,9)) AS cumulative_revenue,
  CAST(revenue_date - min(revenue_date) OVER (PARTITION BY movie_key) + 1 AS BIGINT) AS day_number
FROM (
  SELECT movie_key, revenue_date, CAST(sum(revenue) AS DECIMAL(38,9)) AS daily_revenue
  FROM ({REPORT_CTE}) WHERE movie_key IS NOT NULL GROUP BY 1, 2
)
"""

MOVIE_DAILY_SERIES = f"""
SELECT movie_key, revenue_date, any_value(movie_title) AS movie_title, CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue,
  max(theaters) AS theaters, CAST(count(*) AS BIGINT) AS row_count, any_value(imdb_rating) AS imdb_rating,
  any_value(imdb_votes) AS imdb_votes
FROM ({REPORT_CTE}) GROUP BY movie_key, revenue_date
"""

REVENUE_BY_GENRE = f"""
SELECT genre, CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue, CAST(count(DISTINCT movie_key) AS BIGINT) AS movie_count
FROM (
  SELECT DISTINCT r.revenue_id, r.movie_key, r.revenue, trim(g.genre) AS genre
  FROM ({REPORT_CTE}) r, unnest(string_split(r.genres, ',')) AS g(genre)
  WHERE r.genres IS NOT NULL AND trim(g.genre) <> ''
) GROUP BY genre
"""

# Exact distinct titles per month; the job estimates them.
EXACT_DISTINCT_TITLES_BY_MONTH = """
SELECT date_trunc('month', date)::DATE AS month, CAST(count(DISTINCT title) AS DOUBLE) AS approx_titles,
       CAST(count(*) AS BIGINT) AS row_count
FROM revenue_store GROUP BY 1
"""

# Exact nearest-rank quantiles (rank ceil(q * n)); the job estimates them.
EXACT_REVENUE_QUANTILES_BY_DISTRIBUTOR = f"""
WITH r AS (
  SELECT coalesce({clean_distributor('distributor')}, 'Unknown') AS distributor_name, CAST(revenue AS DOUBLE) AS v
  FROM revenue_store
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY distributor_name ORDER BY v) AS rk,
         count(*) OVER (PARTITION BY distributor_name) AS n
  FROM r
)
SELECT distributor_name, CAST(any_value(n) AS BIGINT) AS row_count,
  max(v) FILTER (WHERE rk = ceil(0.5 * n)) AS p50,
  max(v) FILTER (WHERE rk = ceil(0.9 * n)) AS p90,
  max(v) FILTER (WHERE rk = ceil(0.99 * n)) AS p99
FROM ranked GROUP BY distributor_name
"""

MOVIE_FIRST_WEEK_REVENUE = f"""
WITH r AS (
  SELECT *, min(revenue_date) OVER (PARTITION BY movie_key) AS first_date
  FROM ({REPORT_CTE}) WHERE movie_key IS NOT NULL
)
SELECT movie_key, min(movie_title) AS movie_title, first_date,
  CAST(sum(revenue) AS DECIMAL(38,9)) AS first_week_revenue, count(DISTINCT revenue_date) AS reported_days
FROM r WHERE revenue_date <= first_date + 6 GROUP BY movie_key, first_date
"""

REVENUE_GAPS = f"""
WITH days AS (
  SELECT movie_key, min(movie_title) AS movie_title, revenue_date, sum(revenue) AS revenue
  FROM ({REPORT_CTE}) WHERE movie_key IS NOT NULL GROUP BY movie_key, revenue_date
), marked AS (
  SELECT *, revenue_date - lag(revenue_date) OVER w IS DISTINCT FROM 1 AS starts FROM days
  WINDOW w AS (PARTITION BY movie_key ORDER BY revenue_date)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY movie_key ORDER BY revenue_date) AS run FROM marked
), runs AS (
  SELECT movie_key, min(movie_title) AS movie_title, min(revenue_date) AS first_date, max(revenue_date) AS last_date,
    count(*) AS day_count, CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue
  FROM numbered GROUP BY movie_key, run
)
SELECT *, CAST(lead(first_date) OVER (PARTITION BY movie_key ORDER BY first_date) - last_date - 1 AS BIGINT) AS gap_days FROM runs
"""

REVENUE_CUBE = f"""
WITH r AS (SELECT date_trunc('month', date)::DATE AS month, {clean_distributor("distributor")} AS distributor, revenue FROM revenue_store)
SELECT grouping(month) = 0 AS by_month, grouping(distributor) = 0 AS by_distributor, month, distributor,
  CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue, count(*) AS row_count
FROM r GROUP BY CUBE (month, distributor)
"""
