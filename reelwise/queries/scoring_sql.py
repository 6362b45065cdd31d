"""DuckDB reference SQL for the saved model queries, scoring every user-movie pair."""

from reelwise.queries.loading_sql import (
    CATALOG,
    CLEAN_RATINGS_CTE,
    LIVE_RATINGS_CTE,
    RANKED_SCORES_CTE,
    REGISTERED_USERS_CTE,
    SCORES_CTE,
)

PREDICTED_RATINGS_SQL = f"""WITH {CLEAN_RATINGS_CTE}, {SCORES_CTE}
SELECT user_id, movie_id, rating, prediction FROM clean JOIN scores USING (user_id, movie_id)"""

MODEL_ERROR_SQL = f"""WITH {CLEAN_RATINGS_CTE}, {SCORES_CTE}
SELECT count(*) FILTER (u IS NOT NULL AND m IS NOT NULL) AS scored,
       count(*) FILTER (u IS NULL AND m IS NOT NULL) AS unknown_user,
       count(*) FILTER (u IS NOT NULL AND m IS NULL) AS unknown_movie,
       count(*) FILTER (u IS NULL AND m IS NULL) AS unknown_both,
       sqrt(avg((list_dot_product(u, m) - rating) ** 2)) AS rmse, rmse AS reloaded_rmse
FROM clean LEFT JOIN user_vectors USING (user_id) LEFT JOIN movie_vectors USING (movie_id)"""

TOP_MOVIES_SQL = f"WITH {RANKED_SCORES_CTE} SELECT * FROM ranked"

TOP_UNSEEN_MOVIES_SQL = f"""WITH {CLEAN_RATINGS_CTE}, {LIVE_RATINGS_CTE}, {SCORES_CTE}
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id)::INT AS rank,
       movie_id, prediction
FROM scores ANTI JOIN clean USING (user_id, movie_id) ANTI JOIN live USING (user_id, movie_id)
QUALIFY rank <= 10"""

PUBLISHED_LISTS_SQL = f"""WITH {REGISTERED_USERS_CTE}, {RANKED_SCORES_CTE}
SELECT user_id, list(struct_pack(movie_id, prediction) ORDER BY rank) AS recommendations
FROM ranked JOIN registered USING (user_id) WHERE rank <= 8 GROUP BY user_id"""

ENRICHED_LISTS_SQL = f"""WITH {RANKED_SCORES_CTE}
SELECT user_id, rank, movie_id, title, genres, prediction
FROM ranked JOIN movies USING (movie_id)"""

GENRE_LISTS_SQL = f"""WITH {CATALOG}, {SCORES_CTE}
SELECT user_id, genre,
       row_number() OVER (PARTITION BY user_id, genre
                          ORDER BY prediction DESC, movie_id)::INT AS rank,
       movie_id, title, prediction
FROM (SELECT DISTINCT user_id, genre FROM browse_requests)
JOIN scores USING (user_id) JOIN catalog USING (movie_id)
WHERE list_contains(genres, genre) QUALIFY rank <= 8"""

LISTS_AGAINST_FAVOURITES_SQL = f"""WITH {CLEAN_RATINGS_CTE}, {RANKED_SCORES_CTE}, listed_movies AS (
    SELECT movie_id,
           [g FOR g IN string_split(genres, '|') IF g NOT IN ('', '(no genres listed)')] AS genres
    FROM movies
), favourites AS (
    SELECT * FROM clean JOIN listed_movies USING (movie_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) <= 10
), entries AS (
    SELECT r.user_id, r.movie_id,
           EXISTS (FROM clean c
                   WHERE c.user_id = r.user_id AND c.movie_id = r.movie_id) AS is_rated,
           bool_or(f.movie_id = r.movie_id) AS is_favourite,
           bool_or(list_has_any(f.genres, l.genres)) AS shares_genre
    FROM ranked r JOIN listed_movies l USING (movie_id) JOIN favourites f USING (user_id)
    GROUP BY r.user_id, r.movie_id
)
SELECT user_id, count(movie_id)::INT AS listed, (count(*) FILTER (is_rated))::INT AS already_rated,
       (count(*) FILTER (is_favourite))::INT AS favourite_hits,
       (count(*) FILTER (shares_genre))::INT AS genre_hits
FROM user_vectors SEMI JOIN favourites USING (user_id) LEFT JOIN entries USING (user_id)
GROUP BY user_id"""

EXPOSURE_SQL = f"""WITH {CLEAN_RATINGS_CTE}, {RANKED_SCORES_CTE}
SELECT movie_id,
       (SELECT count(*) FROM ranked r WHERE r.movie_id = v.movie_id) AS list_count,
       (SELECT count(*) FROM ranked r WHERE r.movie_id = v.movie_id AND rank = 1) AS first_count,
       (SELECT count(*) FROM clean c WHERE c.movie_id = v.movie_id) AS rating_count
FROM movie_vectors v"""
