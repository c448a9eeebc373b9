"""Shared fragments of the SQL statements (DuckDB dialect) in which the query modules
state their results declaratively; tables are views under their names."""

from reelstats.functions.catalogue import CANONICAL_GENRES

# Usable rating rows: both ids and a rating that is a number from 1 to 5.
USABLE = (
    "userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL "
    "AND NOT isnan(rating) AND rating BETWEEN 1 AND 5"
)
# Usable rows whose timestamp lies in the history span.
TIMED = USABLE + " AND timestamp >= 1420070400 AND timestamp < 1640995200"
# UTC calendar date of an epoch-second column.
DAY = "(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER))"
MONTH = f"CAST(date_trunc('month', {DAY}) AS DATE)"

_GENRE_VALUES = ", ".join(
    "('" + "".join(c for c in g.lower() if c.isalpha()) + "', '" + g.replace("'", "''") + "')"
    for g in CANONICAL_GENRES
)
# Distinct (movieId, canonical genre) over all catalogue rows.
MOVIE_GENRES_CTE = f"""
genre_names(k, genre) AS (VALUES {_GENRE_VALUES}),
movie_genres AS (
  SELECT DISTINCT p.movieId, n.genre
  FROM (SELECT movieId, unnest(string_split(coalesce(genres, ''), '|')) AS piece FROM movies) p
  JOIN genre_names n ON n.k = lower(regexp_replace(trim(p.piece), '[^\\p{{L}}]', '', 'g'))
)"""

_YEAR_RE = r"^(.*) \(([0-9]{4})(?:-[0-9]{4})?\)$"
_ARTICLE_RE = r"^(.*), (The|A|An)$"
# movieId, title, name, sort_name, release_year of every catalogue row.
PARSED_TITLES_CTE = f"""
clean_titles AS (
  SELECT movieId, title, regexp_replace(trim(title), ' {{2,}}', ' ', 'g') AS ct FROM movies
),
title_parts AS (
  SELECT movieId, title,
         CASE WHEN regexp_matches(ct, '{_YEAR_RE}') THEN regexp_extract(ct, '{_YEAR_RE}', 1) ELSE ct END AS base,
         CASE WHEN regexp_matches(ct, '{_YEAR_RE}') THEN CAST(regexp_extract(ct, '{_YEAR_RE}', 2) AS INTEGER) END
           AS release_year
  FROM clean_titles
),
parsed_titles AS (
  SELECT movieId, title,
         CASE WHEN regexp_matches(base, '{_ARTICLE_RE}') THEN regexp_replace(base, '{_ARTICLE_RE}', '\\2 \\1')
              ELSE base END AS name,
         release_year
  FROM title_parts
)"""

# Normalised user profiles.
PROFILES_CTE = """
profiles AS (
  SELECT userId,
         CASE WHEN upper(trim(gender)) IN ('M', 'F') THEN upper(trim(gender)) END AS gender,
         CASE WHEN age IN (1, 18, 25, 35, 45, 50, 56) THEN age END AS age_band,
         CASE WHEN occupation BETWEEN 0 AND 20 THEN occupation END AS occupation,
         CASE WHEN regexp_full_match(trim(zip), '[0-9]{5}(-[0-9]{4})?') THEN substr(trim(zip), 1, 5) END AS zip5
  FROM users
)"""

# Each (userId, movieId)'s current rating among usable rows with a timestamp.
LATEST_CTE = f"""
latest AS (
  SELECT userId, movieId, rating, timestamp, n_records FROM (
    SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC) AS rn,
           count(*) OVER (PARTITION BY userId, movieId) AS n_records
    FROM ratings WHERE {USABLE} AND timestamp IS NOT NULL
  ) WHERE rn = 1
)"""

# Every delivered rating line with the first failing check as reason (NULL when accepted).
CLASSIFIED_LINES_CTE = r"""
line_text AS (
  SELECT line_id, file, line_no, received_at,
         CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS text
  FROM rating_lines
),
line_fields AS (SELECT *, string_split(text, '::') AS fs FROM line_text),
classified AS (
  SELECT line_id, file, line_no, received_at, fs, CASE
    WHEN regexp_full_match(text, '\s*') THEN 'blank'
    WHEN lower(fs[1]) = 'userid' THEN 'header'
    WHEN len(fs) <> 4 THEN 'field_count'
    WHEN NOT regexp_full_match(fs[1], '[0-9]{1,18}') THEN 'bad_user'
    WHEN NOT regexp_full_match(fs[2], '[0-9]{1,18}') THEN 'bad_movie'
    WHEN NOT regexp_full_match(fs[3], '[1-5](\.0)?') THEN 'bad_rating'
    WHEN NOT regexp_full_match(fs[4], '[0-9]+') OR TRY_CAST(fs[4] AS BIGINT) IS NULL
         OR TRY_CAST(fs[4] AS BIGINT) < 1420070400 OR TRY_CAST(fs[4] AS BIGINT) > epoch(received_at) THEN 'bad_timestamp'
  END AS reason
  FROM line_fields
),
accepted AS (
  SELECT line_id, file, line_no, received_at,
         CAST(fs[1] AS BIGINT) AS userId, CAST(fs[2] AS BIGINT) AS movieId,
         CAST(fs[3] AS FLOAT) AS rating, CAST(fs[4] AS BIGINT) AS timestamp
  FROM classified WHERE reason IS NULL
),
first_arrivals AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY userId, movieId, timestamp ORDER BY received_at, line_id) AS arrival
    FROM accepted
  ) WHERE arrival = 1
)"""

# Delivered rating lines parsed strictly with the fixed ratings schema (empty lines skipped).
PARSED_RATING_LINES_CTE = r"""
raw_text AS (
  SELECT line_id, CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS text
  FROM rating_lines
),
raw_fields AS (SELECT line_id, string_split(text, '::') AS fs FROM raw_text WHERE text <> ''),
parsed_lines AS (
  SELECT line_id,
    CASE WHEN regexp_full_match(fs[1], '[+-]?[0-9]+') THEN TRY_CAST(fs[1] AS BIGINT) END AS userId,
    CASE WHEN regexp_full_match(fs[2], '[+-]?[0-9]+') THEN TRY_CAST(fs[2] AS BIGINT) END AS movieId,
    CASE WHEN regexp_full_match(fs[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')
         THEN TRY_CAST(fs[3] AS FLOAT) END AS rating,
    CASE WHEN regexp_full_match(fs[4], '[+-]?[0-9]+') THEN TRY_CAST(fs[4] AS BIGINT) END AS timestamp
  FROM raw_fields
)"""
