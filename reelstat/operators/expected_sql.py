"""DuckDB statements that state what the batch jobs return.

They run over views named ``ratings``, ``movies`` and ``rating_lines`` and are
written for plain correctness, not speed: the deduplication is a window, the
half-up mean is integer arithmetic on ratings scaled by 10,000.  The tests
compare each job with its statement.
"""

from __future__ import annotations

# Calendar columns of a row, in UTC.
_DATE = "CASE WHEN rated_at IS NULL THEN NULL ELSE DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER) END"

# Half-up mean to two places of the ratings of a group.
_MEAN = "((2 * sum(CAST(round(rating * 10000) AS BIGINT)) + 100 * count(*)) // (200 * count(*)))::DOUBLE / 100"

_COMPLETE = "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)"

# complete rows -> latest per pair -> valid range, with calendar columns; then linked to the catalogue.
CLEAN_CTE = f"""
WITH dated AS (
  SELECT user_id, movie_id, rating, rated_at, ingested_at, {_DATE} AS rating_date FROM ratings
), complete AS (
  SELECT user_id, movie_id, rating, rated_at, ingested_at, rating_date,
         CAST(year(rating_date) AS INTEGER) AS rating_year
  FROM dated WHERE {_COMPLETE}
), deduped AS (
  SELECT * FROM complete
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                             ORDER BY rated_at DESC NULLS LAST, rating DESC, ingested_at ASC) = 1
), clean AS (
  SELECT * FROM deduped WHERE rating BETWEEN 0.5 AND 5.0
), linked AS (
  SELECT * FROM clean WHERE movie_id IN (SELECT movie_id FROM movies)
), top_rated AS (
  SELECT movie_id, {_MEAN} AS avg_rating, count(*) AS n_votes
  FROM linked GROUP BY movie_id HAVING count(*) >= 50
), enriched AS (
  SELECT t.movie_id, m.title, m.genres, t.avg_rating, t.n_votes
  FROM top_rated t JOIN movies m ON t.movie_id = m.movie_id
), exploded AS (
  SELECT * FROM (SELECT *, unnest(string_split(genres, '|')) AS genre FROM enriched)
  WHERE genre <> '(no genres listed)'
), movie_genre AS (
  SELECT DISTINCT movie_id, genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL)
  WHERE genre <> '(no genres listed)'
)
"""

CALENDAR_COLUMNS = f"""
SELECT user_id, movie_id, rating, rated_at, ingested_at, {_DATE} AS rating_date,
       CAST(year({_DATE}) AS INTEGER) AS rating_year
FROM ratings
"""

DROP_INCOMPLETE = f"SELECT * FROM ratings WHERE {_COMPLETE}"

DEDUPLICATE_RATINGS = f"""
SELECT user_id, movie_id, rating, rated_at, ingested_at FROM ratings WHERE {_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY rated_at DESC NULLS LAST, rating DESC, ingested_at ASC) = 1
"""

RATING_RANGE_FILTER = "SELECT * FROM ratings WHERE rating BETWEEN 0.5 AND 5.0 AND NOT isnan(rating)"

CLEAN_RATINGS = CLEAN_CTE + "SELECT * FROM clean"

CLEANING_FUNNEL = CLEAN_CTE + """
, counts AS (
  SELECT 1 AS step_order, 'raw' AS step, (SELECT count(*) FROM ratings) AS rows_kept
  UNION ALL SELECT 2, 'complete', (SELECT count(*) FROM complete)
  UNION ALL SELECT 3, 'deduplicated', (SELECT count(*) FROM deduped)
  UNION ALL SELECT 4, 'in_range', (SELECT count(*) FROM clean)
)
SELECT CAST(step_order AS INTEGER) AS step_order, step, CAST(rows_kept AS BIGINT) AS rows_kept,
       CAST(coalesce(lag(rows_kept) OVER (ORDER BY step_order) - rows_kept, 0) AS BIGINT) AS rows_dropped
FROM counts
"""

RATINGS_PER_YEAR = CLEAN_CTE + "SELECT rating_year, count(*) AS n_ratings FROM clean GROUP BY rating_year"

RATINGS_OF_YEAR_2016 = CLEAN_CTE + "SELECT * FROM clean WHERE rating_year = 2016"

ORPHAN_RATINGS = CLEAN_CTE + "SELECT * FROM clean WHERE movie_id NOT IN (SELECT movie_id FROM movies)"

ORPHAN_KEYS = CLEAN_CTE + """
SELECT movie_id, count(*) AS n_ratings FROM clean
WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
"""

DROP_ORPHANS = CLEAN_CTE + "SELECT * FROM linked"

UNRATED_MOVIES = CLEAN_CTE + """
SELECT DISTINCT movie_id FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM clean)
"""

CATALOGUE_DUPLICATE_IDS = """
SELECT movie_id, count(*) AS n_rows,
       count(DISTINCT (coalesce(title, chr(0)) || chr(1) || coalesce(genres, chr(0)),
                       title IS NULL, genres IS NULL)) AS n_versions
FROM movies GROUP BY movie_id HAVING count(*) >= 2
"""

MOVIE_STATS = CLEAN_CTE + "SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_votes FROM clean GROUP BY movie_id"

TOP_RATED = CLEAN_CTE + "SELECT * FROM top_rated"

TOP_RATED_TOP10 = CLEAN_CTE + """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, n_votes DESC, movie_id) AS INTEGER) AS position,
       movie_id, avg_rating, n_votes
FROM top_rated ORDER BY position LIMIT 10
"""

ENRICH_TOP_RATED = CLEAN_CTE + "SELECT * FROM enriched"

EXPLODE_GENRES = CLEAN_CTE + "SELECT * FROM exploded"

TOP_PER_GENRE = CLEAN_CTE + """
SELECT genre,
       CAST(row_number() OVER (PARTITION BY genre
                               ORDER BY avg_rating DESC, n_votes DESC, movie_id, title NULLS LAST) AS INTEGER) AS genre_rank,
       title, avg_rating, n_votes
FROM exploded QUALIFY genre_rank <= 3
"""

MOST_RATED_TOP10 = CLEAN_CTE + f"""
, per_movie AS (SELECT movie_id, count(*) AS n_votes, {_MEAN} AS avg_rating FROM linked GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY n_votes DESC, movie_id) AS INTEGER) AS position, movie_id, n_votes, avg_rating
FROM per_movie ORDER BY position LIMIT 10
"""

TOP_RATED_PER_YEAR = CLEAN_CTE + f"""
, per_year AS (
  SELECT rating_year, movie_id, {_MEAN} AS avg_rating, count(*) AS n_votes
  FROM linked WHERE rating_year IS NOT NULL GROUP BY rating_year, movie_id HAVING count(*) >= 50
)
SELECT rating_year,
       CAST(row_number() OVER (PARTITION BY rating_year ORDER BY avg_rating DESC, n_votes DESC, movie_id) AS INTEGER) AS year_rank,
       movie_id, avg_rating, n_votes
FROM per_year QUALIFY year_rank <= 3
"""

USER_ACTIVITY = CLEAN_CTE + f"""
SELECT user_id, count(*) AS n_ratings, {_MEAN} AS avg_rating, min(rating_date) AS first_date, max(rating_date) AS last_date
FROM clean GROUP BY user_id
"""

RATING_HISTOGRAM = CLEAN_CTE + "SELECT rating, count(*) AS n_ratings FROM clean GROUP BY rating"

MOVIE_RATING_HISTOGRAM = CLEAN_CTE + "SELECT movie_id, rating, count(*) AS n_ratings FROM linked GROUP BY movie_id, rating"

MONTHLY_RATINGS = CLEAN_CTE + f"""
SELECT CAST(year(rating_date) AS INTEGER) AS rating_year, CAST(month(rating_date) AS INTEGER) AS rating_month,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       {_MEAN} AS avg_rating
FROM clean WHERE rating_date IS NOT NULL GROUP BY 1, 2
"""

GENRE_SUMMARY = CLEAN_CTE + f"""
SELECT g.genre, count(DISTINCT l.movie_id) AS n_movies, count(*) AS n_ratings,
       ((2 * sum(CAST(round(l.rating * 10000) AS BIGINT)) + 100 * count(*)) // (200 * count(*)))::DOUBLE / 100 AS avg_rating
FROM linked l JOIN movie_genre g ON l.movie_id = g.movie_id GROUP BY g.genre
"""

USER_GENRE_PREFERENCES = CLEAN_CTE + f"""
SELECT l.user_id, g.genre, count(*) AS n_ratings,
       ((2 * sum(CAST(round(l.rating * 10000) AS BIGINT)) + 100 * count(*)) // (200 * count(*)))::DOUBLE / 100 AS avg_rating
FROM linked l JOIN movie_genre g ON l.movie_id = g.movie_id GROUP BY l.user_id, g.genre
"""

MOVIE_RATING_TREND = CLEAN_CTE + f"""
SELECT movie_id, rating_year, count(*) AS n_votes, {_MEAN} AS avg_rating
FROM linked WHERE rating_year IS NOT NULL GROUP BY movie_id, rating_year
"""

GENRE_TOKENS = """
WITH tokens AS (
  SELECT row_number() OVER () AS row_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL
)
SELECT genre, count(DISTINCT row_id) AS n_rows, count(*) AS n_occurrences FROM tokens GROUP BY genre
"""

SKEWED_MOVIES = CLEAN_CTE + """
SELECT movie_id, count(*) AS n_ratings, count(*) / (SELECT count(*) FROM clean) AS share
FROM clean GROUP BY movie_id HAVING count(*) / (SELECT count(*) FROM clean) >= 0.01
"""

RERATED_PAIRS = f"""
SELECT user_id, movie_id, count(*) AS n_rows, count(DISTINCT rating) AS n_values,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings WHERE {_COMPLETE} GROUP BY user_id, movie_id HAVING count(*) >= 2
"""

REDELIVERED_ROWS = """
SELECT user_id, movie_id, rating, rated_at, ingested_at, count(*) AS n_copies
FROM ratings GROUP BY ALL HAVING count(*) >= 2
"""

FEED_LAG_BY_DAY = """
SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date, count(*) AS n_rows,
       count(*) FILTER (WHERE rated_at IS NOT NULL
                        AND epoch_us(ingested_at) - rated_at * CAST(1000000 AS BIGINT) > CAST(604800000000 AS BIGINT)) AS n_late,
       count(*) FILTER (WHERE rated_at IS NULL) AS n_no_time
FROM ratings GROUP BY 1
"""

LATE_RATINGS = """
SELECT *, CAST(floor(epoch_us(ingested_at) / 1000000) AS BIGINT) - rated_at AS lag_seconds
FROM ratings
WHERE rated_at IS NOT NULL AND CAST(floor(epoch_us(ingested_at) / 1000000) AS BIGINT) - rated_at > 604800
"""

ORPHAN_ALERTS = f"""
SELECT user_id, movie_id, rating, rated_at, ingested_at FROM ratings
WHERE {_COMPLETE} AND movie_id NOT IN (SELECT movie_id FROM movies)
"""

DAILY_COUNTS = f"""
SELECT {_DATE} AS rating_date, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM (SELECT DISTINCT * FROM ratings
      WHERE {_COMPLETE} AND rated_at IS NOT NULL AND rating BETWEEN 0.5 AND 5.0)
GROUP BY 1
"""


GENRE_TREND_PER_YEAR = CLEAN_CTE + """
SELECT g.genre, l.rating_year, count(DISTINCT l.movie_id) AS n_movies, count(*) AS n_ratings,
       ((2 * sum(CAST(round(l.rating * 10000) AS BIGINT)) + 100 * count(*)) // (200 * count(*)))::DOUBLE / 100 AS avg_rating
FROM linked l JOIN movie_genre g ON l.movie_id = g.movie_id
WHERE l.rating_year IS NOT NULL GROUP BY g.genre, l.rating_year
"""

CLEANING_REJECTS = f"""
WITH ranked AS (
  SELECT user_id, movie_id, rating, rated_at, ingested_at,
         row_number() OVER (PARTITION BY user_id, movie_id
                            ORDER BY rated_at DESC NULLS LAST, rating DESC, ingested_at ASC) AS rn
  FROM ratings WHERE {_COMPLETE}
)
SELECT user_id, movie_id, rating, rated_at, ingested_at, 'incomplete' AS reason FROM ratings WHERE NOT ({_COMPLETE})
UNION ALL
SELECT user_id, movie_id, rating, rated_at, ingested_at,
       CASE WHEN rn > 1 THEN 'duplicate' ELSE 'out_of_range' END
FROM ranked WHERE rn > 1 OR NOT (rating BETWEEN 0.5 AND 5.0)
"""

CATALOGUE_AS_READ = "SELECT movie_id, title, genres FROM movies"

CATALOGUE_ISSUES = """
SELECT movie_id, title, genres,
       CASE WHEN title IS NULL OR trim(title, ' ') = '' THEN 'no_title'
            WHEN genres IS NULL OR genres = '(no genres listed)' THEN 'no_genres' END AS issue
FROM movies
"""

WEIGHTED_TOP_RATED = CLEAN_CTE + f"""
, per_movie AS (
  SELECT movie_id, count(*) AS n, sum(CAST(round(rating * 10000) AS BIGINT)) AS s4, {_MEAN} AS avg_rating
  FROM linked GROUP BY movie_id
), totals AS (SELECT sum(s4) AS t4, sum(n) AS tn FROM per_movie)
SELECT movie_id, n AS n_votes, avg_rating,
       ((CAST(s4 AS HUGEINT) * tn + 50 * t4) * 200 + (n + 50) * tn * 10000) // ((n + 50) * tn * 20000) / 100.0
         AS weighted_rating
FROM per_movie, totals WHERE n >= 50
"""

RELEASE_YEAR_PROFILE = CLEAN_CTE + f"""
, years AS (
  SELECT DISTINCT movie_id, CAST(regexp_extract(title, '\\((\\d{{4}})\\)\\s*$', 1) AS INTEGER) AS release_year
  FROM movies WHERE regexp_extract(title, '\\((\\d{{4}})\\)\\s*$', 1) <> ''
), per_movie AS (
  SELECT movie_id, count(*) AS n, sum(CAST(round(rating * 10000) AS BIGINT)) AS s4 FROM clean GROUP BY movie_id
)
SELECT release_year, count(*) AS n_movies, count(p.n) AS n_rated_movies, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS n_ratings,
       CASE WHEN sum(p.n) > 0 THEN ((2 * sum(p.s4) + 100 * sum(p.n)) // (200 * sum(p.n)))::DOUBLE / 100 END AS avg_rating
FROM years y LEFT JOIN per_movie p ON y.movie_id = p.movie_id GROUP BY release_year
"""

DIVISIVE_MOVIES = CLEAN_CTE + """, votes AS (
  SELECT movie_id, count(*) AS n_votes, count(*) FILTER (rating <= 2) AS n_low, count(*) FILTER (rating >= 4) AS n_high
  FROM linked GROUP BY movie_id HAVING count(*) >= 50
), split AS (SELECT *, least(n_low, n_high) / n_votes AS split_share FROM votes)
SELECT CAST(row_number() OVER (ORDER BY split_share DESC, n_votes DESC, movie_id) AS INTEGER) AS position, *
FROM split WHERE split_share > 0
"""

MOVIES_LIKED_TOGETHER = CLEAN_CTE + """, likes AS (
  SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS n FROM linked WHERE rating >= 4
), pairs AS (
  SELECT a.movie_id, b.movie_id AS companion_id, count(*) AS n_both, count(*) / (any_value(a.n) + any_value(b.n) - count(*)) AS similarity
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  WHERE a.n >= 50 AND b.n >= 50 GROUP BY a.movie_id, b.movie_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, n_both DESC, companion_id) AS INTEGER) AS companion_rank FROM pairs
)
SELECT movie_id, companion_rank, companion_id, n_both, similarity FROM ranked WHERE companion_rank <= 10
"""

_RANKED = "SELECT movie_id, avg_rating, CAST(row_number() OVER (ORDER BY avg_rating DESC, n_votes DESC, movie_id) AS INTEGER) AS position FROM top_rated"
_BEFORE_2024 = "FROM (SELECT * FROM ratings WHERE ingested_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')"

RANKING_CHANGES = f"""
SELECT movie_id, a.position AS old_position, b.position AS new_position, a.avg_rating AS old_avg, b.avg_rating AS new_avg
FROM ({CLEAN_CTE.replace("FROM ratings", _BEFORE_2024)} {_RANKED}) a FULL JOIN ({CLEAN_CTE} {_RANKED}) b USING (movie_id)
"""

_TRUE_TIMES = "FROM (SELECT * REPLACE (CASE WHEN rated_at >= 100000000000 THEN rated_at // 1000 ELSE rated_at END AS rated_at) FROM ratings)"

SILVER_WITH_TRUE_TIMES = CLEAN_CTE.replace("FROM ratings", _TRUE_TIMES) + "SELECT * FROM clean"

RATING_HISTORY = f"""
WITH best AS (
  SELECT user_id, movie_id, rated_at, max(rating) AS rating FROM ratings WHERE {_COMPLETE} AND rated_at IS NOT NULL GROUP BY ALL
), changes AS (
  SELECT * FROM best QUALIFY lag(rating) OVER (PARTITION BY user_id, movie_id ORDER BY rated_at) IS DISTINCT FROM rating
), periods AS (
  SELECT *, lead(rated_at) OVER (PARTITION BY user_id, movie_id ORDER BY rated_at) AS valid_to FROM changes
)
SELECT user_id, movie_id, rating, rated_at AS valid_from, valid_to FROM periods WHERE rating BETWEEN 0.5 AND 5.0
"""

RATER_RETENTION = f"""
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', timezone('Europe/Paris', to_timestamp(rated_at))) AS DATE) AS month
  FROM (SELECT * FROM ratings WHERE {_COMPLETE} AND rated_at >= 0 AND rated_at <= epoch(ingested_at))
), cohorts AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM active),
sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS n_users, any_value(cohort_users) AS cohort_users
FROM cohorts JOIN sizes USING (cohort_month) GROUP BY ALL
"""

ONE_ROW_PER_MOVIE = r"""
WITH titled AS (SELECT movie_id, nullif(trim(title, ' '), '') AS title, genres FROM movies),
tokens AS (
  SELECT DISTINCT movie_id, trim(genre, ' ') AS genre FROM (SELECT movie_id, unnest(string_split(lower(genres), '|')) AS genre FROM titled)
  WHERE trim(genre, ' ') NOT IN ('', '(no genres listed)')
), listed AS (SELECT movie_id, list(genre ORDER BY genre) AS genres FROM tokens GROUP BY movie_id),
named AS (SELECT movie_id, min(title) AS title, count(DISTINCT title) AS n_titles FROM titled GROUP BY movie_id)
SELECT movie_id, title, TRY_CAST(nullif(regexp_extract(title, '\(([0-9]{4})\)$', 1), '') AS INTEGER) AS release_year,
       coalesce(listed.genres, []) AS genres, n_titles
FROM named LEFT JOIN listed USING (movie_id)
"""

_TIMED = """
SELECT DISTINCT user_id, movie_id, rating, rated_at, ingested_at FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND rated_at >= 0 AND rated_at <= epoch(ingested_at)
"""

RATING_FEATURES = f"""
WITH events AS (SELECT *, row_number() OVER () AS id FROM ({_TIMED})),
of_movie AS (
  SELECT e.id, count(*) AS votes, sum(k.rating) / count(*) AS mean
  FROM events e JOIN events k ON k.movie_id = e.movie_id AND epoch_us(k.ingested_at) < e.rated_at * 1000000 GROUP BY e.id
), of_user AS (
  SELECT e.id, count(*) AS votes, sum(k.rating) / count(*) AS mean
  FROM events e JOIN events k ON k.user_id = e.user_id AND epoch_us(k.ingested_at) < e.rated_at * 1000000 GROUP BY e.id
)
SELECT user_id, movie_id, rating, rated_at, ingested_at, coalesce(m.votes, 0) AS movie_votes, m.mean AS movie_mean,
       coalesce(u.votes, 0) AS user_votes, u.mean AS user_mean
FROM events LEFT JOIN of_movie m USING (id) LEFT JOIN of_user u USING (id)
"""

MONTHLY_CHARTS = f"""
WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(ingested_at)) + INTERVAL 1 MONTH, max(ingested_at), INTERVAL 1 MONTH)) AS DATE) AS chart_month FROM ratings
), votes AS (
  SELECT chart_month, user_id, movie_id, rating FROM months JOIN ratings ON ingested_at < chart_month WHERE {_COMPLETE}
  QUALIFY row_number() OVER (PARTITION BY chart_month, user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC, ingested_at) = 1
), rated AS (
  SELECT chart_month, movie_id, {_MEAN} AS avg_rating, count(*) AS n_votes FROM votes
  WHERE rating BETWEEN 0.5 AND 5.0 AND movie_id IN (SELECT movie_id FROM movies) GROUP BY ALL HAVING count(*) >= 50
), charts AS (
  SELECT *, row_number() OVER (PARTITION BY chart_month ORDER BY avg_rating DESC, n_votes DESC, movie_id) AS position FROM rated QUALIFY position <= 10
)
SELECT c.chart_month, CAST(c.position AS INTEGER) AS position, c.movie_id, c.avg_rating, c.n_votes, CAST(p.position AS INTEGER) AS previous_position,
       count(*) OVER (PARTITION BY c.movie_id ORDER BY c.chart_month) AS months_charted
FROM charts c LEFT JOIN charts p ON p.movie_id = c.movie_id AND p.chart_month = c.chart_month - INTERVAL 1 MONTH
"""

_PANEL_TIMES = """FROM (
  SELECT user_id, movie_id, rating, ingested_at, CASE WHEN rated_at >= 0 AND rated_at <= epoch(ingested_at) THEN rated_at END AS rated_at FROM panel_ratings
) WHERE rated_at IS NOT NULL
"""
_PARIS_DATE = "CAST(timezone('Europe/Paris', to_timestamp(rated_at)) AS DATE)"
PANEL_SILVER = CLEAN_CTE.replace(_DATE, _PARIS_DATE).replace("FROM ratings", _PANEL_TIMES) + "SELECT * FROM clean"

# Exact users, which the estimates are held against.
GENRE_YEAR_USERS = CLEAN_CTE + """, lines AS (
  SELECT user_id, rating_year, genre FROM linked JOIN movie_genre USING (movie_id) WHERE rating_year IS NOT NULL
)
SELECT genre, rating_year, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users FROM lines GROUP BY GROUPING SETS ((genre, rating_year), (genre))
UNION ALL
SELECT NULL, rating_year, count(*), count(DISTINCT user_id) FROM linked WHERE rating_year IS NOT NULL GROUP BY GROUPING SETS ((rating_year), ()) HAVING count(*) > 0
"""

ACTIVITY_SPELLS = """
WITH active AS (
  SELECT DISTINCT * FROM (SELECT user_id, movie_id, rating, rated_at, ingested_at FROM ratings UNION ALL SELECT user_id, movie_id, rating, rated_at, ingested_at FROM panel_ratings)
  WHERE user_id IS NOT NULL AND rated_at >= 0 AND rated_at <= epoch(ingested_at)
), steps AS (
  SELECT user_id, rated_at, CASE WHEN rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) <= 2592000 THEN 0 ELSE 1 END AS begins FROM active
), numbered AS (
  SELECT user_id, rated_at, CAST(sum(begins) OVER (PARTITION BY user_id ORDER BY rated_at ROWS UNBOUNDED PRECEDING) AS INTEGER) AS spell_no FROM steps
)
SELECT user_id, spell_no, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at, count(*) AS n_rows FROM numbered GROUP BY ALL
"""

CORE_RATINGS_START = CLEAN_CTE.replace("FROM ratings", "FROM (SELECT * FROM ratings UNION ALL SELECT * FROM panel_ratings)") + "SELECT user_id, movie_id, rating FROM clean"
