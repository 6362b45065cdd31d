"""DuckDB SQL equivalents of the app user queries."""

from reelwise.queries.loading_sql import (
    ACCEPTED_ANSWERS_CTE,
    CATALOG,
    CLEAN_RATINGS_CTE,
    LIVE_RATINGS_CTE,
    RANKED_SCORES_CTE,
    REGISTERED_USERS_CTE,
)

AUDIENCE_SQL = """
SELECT user_id, count(*) AS account_count, min(joined_at) AS first_joined_at
FROM app_users WHERE user_id IS NOT NULL GROUP BY user_id"""

ONBOARDING_STATUS_SQL = f"""WITH {REGISTERED_USERS_CTE}, {LIVE_RATINGS_CTE}
SELECT user_id, count(movie_id) AS rated_count, greatest(5 - rated_count, 0)::INT AS remaining,
       rated_count >= 5 AS is_eligible
FROM registered LEFT JOIN live USING (user_id) GROUP BY user_id"""

GATED_REQUESTS_SQL = f"""WITH {LIVE_RATINGS_CTE}, counted AS (
    SELECT *, CASE WHEN user_id IS NOT NULL THEN (
                  SELECT count(*) FROM live
                  WHERE live.user_id = r.user_id AND added_at <= requested_at) END AS rated_count
    FROM browse_requests r
)
SELECT request_id, rated_count,
       CASE WHEN user_id IS NULL AND route = 'ask' THEN 'sign_in'
            WHEN rated_count < 5 AND route <> 'ask' THEN 'rate_more' ELSE 'served' END AS outcome,
       if(outcome = 'rate_more', 5 - rated_count, 0)::INT AS remaining
FROM counted"""

STALE_USERS_SQL = f"""WITH {LIVE_RATINGS_CTE}, lists AS (
    SELECT user_id, max(list_stored_at) AS stored_at
    FROM app_users WHERE user_id IS NOT NULL GROUP BY user_id
), effective AS (
    SELECT * FROM valid
    QUALIFY bool_or(op = 'add') OVER (PARTITION BY user_id, movie_id ORDER BY event_time, event_id)
)
SELECT user_id, if(stored_at IS NULL, 'no_list', 'ratings_changed') AS reason,
       count(event_id) FILTER (stored_at IS NULL OR event_time > stored_at) AS pending_events
FROM lists LEFT JOIN effective USING (user_id)
GROUP BY user_id, stored_at HAVING stored_at IS NULL OR pending_events > 0"""

ACCEPTED_ANSWERS_SQL = f"WITH {ACCEPTED_ANSWERS_CTE} SELECT * FROM accepted"

USER_HISTORY_SQL = f"""WITH {REGISTERED_USERS_CTE}, {CLEAN_RATINGS_CTE}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) AS position,
       movie_id, rating, title, genres
FROM clean JOIN registered USING (user_id) JOIN movies USING (movie_id)"""

USER_REPORT_SQL = f"""WITH {REGISTERED_USERS_CTE}, {LIVE_RATINGS_CTE}, {RANKED_SCORES_CTE}
SELECT user_id, 'rated' AS section,
       row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id)::INT AS position,
       movie_id, title, genres, rating::DOUBLE AS value
FROM live JOIN registered USING (user_id) JOIN movies USING (movie_id)
UNION ALL
SELECT user_id, 'recommended', rank, movie_id, title, genres, prediction
FROM ranked JOIN registered USING (user_id) JOIN movies USING (movie_id) WHERE rank <= 8"""

HOME_PAGES_SQL = f"""WITH {REGISTERED_USERS_CTE}, {LIVE_RATINGS_CTE}, {RANKED_SCORES_CTE}, {CATALOG}, eligible AS (
    SELECT user_id FROM live JOIN registered USING (user_id) GROUP BY user_id HAVING count(*) >= 5
), shelf AS (
    SELECT row_number() OVER (ORDER BY movie_id)::INT AS position, movie_id, title
    FROM catalog QUALIFY position <= 8
)
SELECT user_id, 'shelf' AS section, position, movie_id, title, rating::DOUBLE AS value
FROM (SELECT * FROM eligible, shelf) LEFT JOIN live USING (user_id, movie_id)
UNION ALL
SELECT user_id, 'recommended', rank, movie_id, title, prediction
FROM ranked JOIN eligible USING (user_id) JOIN movies USING (movie_id) WHERE rank <= 8"""
