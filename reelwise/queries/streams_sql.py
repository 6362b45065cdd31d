"""DuckDB reference SQL for the streaming jobs' final tables, computed over the full input."""

from reelwise.queries.imports_sql import IMPORTED_RATINGS_SQL
from reelwise.queries.loading_sql import (
    ACCEPTED_ANSWERS_CTE,
    LIVE_RATINGS_CTE,
    SCORES_CTE,
)

RATING_STATE_SQL = (
    f"WITH {LIVE_RATINGS_CTE} SELECT user_id, movie_id, rating, last_event_id FROM live"
)

LIVE_POPULARITY_SQL = f"""WITH {LIVE_RATINGS_CTE}
SELECT movie_id, count(*) AS rating_count, avg(rating) AS mean_rating FROM live GROUP BY movie_id"""

DAILY_ERROR_SQL = f"""WITH {LIVE_RATINGS_CTE}, {SCORES_CTE}
SELECT make_timestamp(epoch_us(event_time))::DATE AS event_day, count(*) AS event_count,
       count(list_dot_product(u, m)) AS scored,
       sqrt(avg((list_dot_product(u, m) - rating) ** 2)) AS rmse
FROM valid LEFT JOIN user_vectors USING (user_id) LEFT JOIN movie_vectors USING (movie_id)
GROUP BY event_day"""

ONBOARDING_PROGRESS_SQL = f"""WITH {LIVE_RATINGS_CTE}
SELECT user_id, count(*) AS rated_count, greatest(5 - count(*), 0)::INT AS remaining,
       list(added_at ORDER BY added_at)[5] AS passed_at
FROM live GROUP BY user_id"""

QUIZ_RATINGS_SQL = f"""WITH {ACCEPTED_ANSWERS_CTE}
SELECT user_id, coalesce(list(movie_id ORDER BY position) FILTER (position > 0), []) AS movie_ids,
       coalesce(list(rating ORDER BY position) FILTER (position > 0), []) AS ratings,
       count(position) = 5 AS is_complete
FROM (SELECT DISTINCT user_id FROM quiz_answers) LEFT JOIN accepted USING (user_id)
GROUP BY user_id"""

NEW_RATINGS_SQL = (
    f"({IMPORTED_RATINGS_SQL}) EXCEPT SELECT user_id, movie_id, rating FROM ratings"
)
