"""Shared fragments of the reference SQL (DuckDB dialect) that state what the jobs return.

The statements run over views named after the tables. They are the test
oracles of the jobs: written independently, in plain SQL, from the rules the
jobs implement.
"""

from __future__ import annotations

# Leading and trailing Unicode whitespace.
_EDGE = r"'^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$'"

# Run clock and reporting period of the jobs.
NOW_SQL = "TIMESTAMPTZ '2024-02-01 06:00:00+00'"
PERIOD_SQL = "DATE '2023-01-01' AND DATE '2023-12-31'"
PROVIDER_KEY_SQL = "'zq7-demo-credential-4411'"


def strip(x: str) -> str:
    return f"regexp_replace({x}, {_EDGE}, '', 'g')"


def blank(x: str) -> str:
    return f"({x} IS NULL OR {strip(x)} = '')"


def clean_distributor(x: str) -> str:
    s = strip(x)
    return f"CASE WHEN {s} = '' OR {s} = 'N/A' THEN NULL ELSE {s} END"


def parse_date(x: str) -> str:
    s = strip(x)
    return f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_cast({s} AS DATE) END"


def parse_money(x: str) -> str:
    s = strip(x)
    return f"CASE WHEN regexp_full_match({s}, '-?[0-9]+(\\.[0-9]{{1,9}})?') THEN try_cast({s} AS DECIMAL(38,9)) END"


def parse_count(x: str) -> str:
    s = strip(x)
    return f"CASE WHEN regexp_full_match({s}, '-?[0-9]+') THEN try_cast({s} AS BIGINT) END"


def key64(json_text: str) -> str:
    """Signed 64-bit value of the first 16 hex digits of the MD5 of ``json_text``."""
    h = f"md5({json_text})"
    unsigned = f"('0x' || substr({h}, 1, 16))::UBIGINT::HUGEINT"
    return (f"CAST({unsigned} - CASE WHEN {unsigned} >= 9223372036854775808::HUGEINT "
            f"THEN 18446744073709551616::HUGEINT ELSE 0::HUGEINT END AS BIGINT)")


def movie_key(title: str, day: str, distributor: str) -> str:
    return key64(f"to_json({{'title': {title}, 'first_revenue_date': {day}, 'first_distributor': {distributor}}})")


def distributor_key(cleaned: str) -> str:
    return key64(f"to_json({{'distributor': {cleaned}}})")


def utc_date(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


FLAGGED_FEED = f"""
  SELECT *,
    {blank('id')} AS bad_id,
    {blank('title')} AS bad_title,
    {parse_date('date')} IS NULL AS bad_date,
    {parse_money('revenue')} IS NULL AS bad_revenue,
    (NOT {blank('theaters')} AND {parse_count('theaters')} IS NULL) AS bad_theaters
  FROM revenue_feed
"""

SILVER_REVENUE_CTE = f"""
  SELECT id AS revenue_id, source_movie_id, date AS revenue_date, title AS source_title, revenue, theaters,
         {clean_distributor('distributor')} AS distributor
  FROM revenue_store
"""

LATEST_SUCCESS_CTE = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_movie_id
      ORDER BY requested_at DESC NULLS LAST, loaded_at DESC NULLS LAST, attempt_id DESC NULLS LAST) AS rn
    FROM fetch_attempts WHERE outcome = 'succeeded' AND is_final
  ) WHERE rn = 1
"""


def scalar(field: str) -> str:
    path = f"'$.{field}'"
    return (f"CASE WHEN json_type(payload, {path}) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') "
            f"THEN json_extract_string(payload, {path}) END")


def _na(x: str) -> str:
    return f"CASE WHEN {x} = 'N/A' THEN NULL ELSE {x} END"


SILVER_MOVIES_CTE = f"""
  SELECT source_movie_id, requested_title AS source_title,
    {scalar('imdbID')} AS imdb_id,
    {scalar('Title')} AS omdb_title,
    CASE WHEN regexp_full_match({scalar('Year')}, '-?[0-9]+') THEN try_cast({scalar('Year')} AS BIGINT) END
      AS release_year,
    {_na(scalar('Genre'))} AS genres,
    {_na(scalar('Director'))} AS director,
    {_na(scalar('Country'))} AS country,
    try_cast({scalar('imdbRating')} AS DECIMAL(38,9)) AS imdb_rating,
    CASE WHEN regexp_full_match(replace({scalar('imdbVotes')}, ',', ''), '-?[0-9]+')
      THEN try_cast(replace({scalar('imdbVotes')}, ',', '') AS BIGINT) END AS imdb_votes,
    requested_at AS omdb_fetched_at
  FROM ({LATEST_SUCCESS_CTE})
"""

DIM_MOVIE_CTE = f"""
  SELECT source_movie_id AS movie_key, source_title, coalesce(omdb_title, source_title) AS movie_title, imdb_id,
         release_year, genres, director, country, imdb_rating, imdb_votes
  FROM ({SILVER_MOVIES_CTE})
"""

DIM_DISTRIBUTOR_CTE = f"""
  SELECT DISTINCT {distributor_key('distributor')} AS distributor_key,
         coalesce(distributor, 'Unknown') AS distributor_name
  FROM ({SILVER_REVENUE_CTE})
"""

FACT_CTE = f"""
  SELECT revenue_id, source_movie_id AS movie_key, {distributor_key('distributor')} AS distributor_key,
         revenue_date, revenue, theaters
  FROM ({SILVER_REVENUE_CTE})
"""

FIRST_TITLE_CTE = f"""
  SELECT source_movie_id, source_title FROM (
    SELECT source_movie_id, source_title,
      row_number() OVER (PARTITION BY source_movie_id ORDER BY revenue_date, revenue_id) AS rn
    FROM ({SILVER_REVENUE_CTE}) WHERE source_movie_id IS NOT NULL
  ) WHERE rn = 1
"""

REPORT_CTE = f"""
  SELECT f.revenue_id, f.movie_key, f.distributor_key, f.revenue_date, f.revenue, f.theaters,
    coalesce(m.movie_title, t.source_title,
             'Unknown movie [' || coalesce(CAST(f.movie_key AS VARCHAR), 'missing ID') || ']') AS movie_title,
    m.release_year, m.genres, m.director, m.country, m.imdb_id, m.imdb_rating, m.imdb_votes,
    coalesce(d.distributor_name, 'Unknown') AS distributor_name
  FROM ({FACT_CTE}) f
  LEFT JOIN ({DIM_MOVIE_CTE}) m ON f.movie_key = m.movie_key
  LEFT JOIN ({FIRST_TITLE_CTE}) t ON f.movie_key = t.source_movie_id
  LEFT JOIN ({DIM_DISTRIBUTOR_CTE}) d ON f.distributor_key = d.distributor_key
"""
