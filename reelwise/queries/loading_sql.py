"""DuckDB common table expressions shared by the other ``*_sql`` modules."""

CLEAN_RATINGS_CTE = """clean AS (
    SELECT DISTINCT user_id, movie_id, rating FROM ratings WHERE rating BETWEEN 0.5 AND 5
)"""

LATEST_RATINGS_CTE = """latest AS (
    SELECT user_id, movie_id, rating, rated_at,
           count(DISTINCT rating) OVER (PARTITION BY user_id, movie_id) AS value_count
    FROM ratings
    WHERE rating BETWEEN 0.5 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
)"""

LIVE_RATINGS_CTE = """valid AS (
    SELECT DISTINCT * FROM rating_events
    WHERE op IN ('add', 'update') AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5
), live AS (
    SELECT user_id, movie_id,
           last(rating ORDER BY event_time, event_id) AS rating,
           last(event_id ORDER BY event_time, event_id) AS last_event_id,
           min(event_time) FILTER (op = 'add') AS added_at,
           max(event_time) AS changed_at
    FROM valid GROUP BY user_id, movie_id HAVING bool_or(op = 'add')
)"""

ACCEPTED_ANSWERS_CTE = r"""accepted AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY answer_id)::INT AS position,
           answer_id, movie_id, try_cast(trim(answer, ' ') AS DOUBLE) AS rating
    FROM quiz_answers
    WHERE regexp_full_match(answer, ' *[0-9]+(\.[0-9]+)? *')
      AND try_cast(trim(answer, ' ') AS DOUBLE) BETWEEN 1 AND 5
    QUALIFY position <= 5
)"""

REGISTERED_USERS_CTE = (
    "registered AS (SELECT DISTINCT user_id FROM app_users WHERE user_id IS NOT NULL)"
)

RECORDS_CTE = """records AS (
    SELECT *, title IS NOT NULL AND release_year IS NOT NULL AND poster IS NOT NULL
              AND score IS NOT NULL AND summary IS NOT NULL AND runtime IS NOT NULL
              AND genres IS NOT NULL AS is_complete
    FROM scraped_records
)"""

CATALOG = rf"""{RECORDS_CTE}, catalog AS (
    SELECT r.external_id, m.movie_id, r.title, r.release_year, r.poster,
           CASE WHEN regexp_full_match(r.score, '[0-9]+(\.[0-9]+)?')
                THEN try_cast(r.score AS DOUBLE) END AS score,
           r.summary, r.runtime, [lower(g) FOR g IN r.genres] AS genres
    FROM movies m
    JOIN movie_links l ON l.movie_id = m.movie_id
    JOIN records r ON r.external_id = l.external_id
    WHERE m.title IS NOT NULL AND m.genres IS NOT NULL AND r.is_complete
    QUALIFY row_number() OVER (PARTITION BY m.movie_id ORDER BY r.record_id DESC) = 1
)"""

SCORES_CTE = """user_vectors AS (
    SELECT user_id, features::DOUBLE[] AS u FROM user_factors
    WHERE len(features) = 20 AND len([x FOR x IN features IF isfinite(x)]) = 20
), movie_vectors AS (
    SELECT movie_id, features::DOUBLE[] AS m FROM movie_factors
    WHERE len(features) = 20 AND len([x FOR x IN features IF isfinite(x)]) = 20
), scores AS NOT MATERIALIZED (
    SELECT user_id, movie_id, list_dot_product(u, m) AS prediction FROM user_vectors, movie_vectors
)"""

RANKED_SCORES_CTE = f"""{SCORES_CTE}, ranked AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id)::INT AS rank,
           movie_id, prediction
    FROM scores QUALIFY rank <= 10
)"""
