"""DuckDB reference SQL for the rating history queries."""

from reelwise.queries.loading_sql import (
    ACCEPTED_ANSWERS_CTE,
    CLEAN_RATINGS_CTE,
    LATEST_RATINGS_CTE,
    LIVE_RATINGS_CTE,
)

CLEAN_RATINGS_SQL = f"WITH {CLEAN_RATINGS_CTE} SELECT * FROM clean"

LATEST_RATINGS_SQL = f"WITH {LATEST_RATINGS_CTE} SELECT * FROM latest"

RATING_PROFILE_SQL = f"""WITH {CLEAN_RATINGS_CTE}, counts AS (
    SELECT (SELECT count(*) FROM ratings) AS input_rows,
           (SELECT count(*) FROM ratings WHERE rating BETWEEN 0.5 AND 5) AS valid_rows,
           count(*) AS rating_count, count(DISTINCT user_id) AS user_count,
           count(DISTINCT movie_id) AS movie_count
    FROM clean
)
SELECT input_rows, input_rows - valid_rows AS invalid_rows,
       valid_rows - rating_count AS repeated_rows, rating_count, user_count, movie_count,
       100 * (1 - rating_count / nullif(user_count * movie_count, 0)) AS sparsity_pct
FROM counts"""

USER_ACTIVITY_SQL = f"""WITH {CLEAN_RATINGS_CTE}
SELECT user_id, count(*) AS rating_count,
       row_number() OVER (ORDER BY count(*) DESC, user_id) AS position
FROM clean GROUP BY user_id"""

MOVIE_POPULARITY_SQL = f"""WITH {CLEAN_RATINGS_CTE}
SELECT movie_id, count(*) AS rating_count,
       row_number() OVER (ORDER BY count(*) DESC, movie_id) AS position
FROM clean GROUP BY movie_id"""

GENRE_PROFILE_SQL = f"""WITH {CLEAN_RATINGS_CTE}, movie_genres AS (
    SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies
)
SELECT genre, count(*) AS rating_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT movie_id) AS movie_count, avg(rating) AS mean_rating,
       100 * (1 - rating_count / (user_count * movie_count)) AS sparsity_pct
FROM clean JOIN movie_genres USING (movie_id) WHERE genre <> '' GROUP BY genre"""

TOP_RATED_SQL = f"""WITH {CLEAN_RATINGS_CTE}
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id)::INT AS rank,
       movie_id, rating, title, genres
FROM clean JOIN movies USING (movie_id) QUALIFY rank <= 10"""

RATINGS_WITH_QUIZ_SQL = f"""WITH {CLEAN_RATINGS_CTE}, {ACCEPTED_ANSWERS_CTE}
SELECT * FROM clean UNION ALL SELECT user_id, movie_id, rating FROM accepted"""

MERGED_RATINGS_SQL = f"""WITH {CLEAN_RATINGS_CTE}, {LIVE_RATINGS_CTE}
SELECT * FROM clean UNION SELECT user_id, movie_id, rating FROM live"""
