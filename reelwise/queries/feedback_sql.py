"""DuckDB reference SQL for the feedback queries."""

from reelwise.queries.loading_sql import LATEST_RATINGS_CTE, LIVE_RATINGS_CTE

RATING_CHANGES_CTE = f"""{LATEST_RATINGS_CTE}, {LIVE_RATINGS_CTE}, changes AS (
    SELECT op, user_id, movie_id, last(rating ORDER BY event_time, event_id) AS new_rating
    FROM valid GROUP BY op, user_id, movie_id
)"""

LIVE_RATINGS_SQL = f"WITH {LIVE_RATINGS_CTE} SELECT user_id, movie_id, rating, added_at, changed_at FROM live"

RATINGS_AFTER_ADDS_SQL = f"""WITH {RATING_CHANGES_CTE}
SELECT user_id, movie_id, coalesce(new_rating, rating) AS rating,
       CASE WHEN latest.rating IS NULL THEN 'inserted'
            WHEN new_rating IS NULL THEN 'kept' ELSE 'overwritten' END AS outcome
FROM latest FULL JOIN (SELECT * FROM changes WHERE op = 'add') USING (user_id, movie_id)"""

RATINGS_AFTER_UPDATES_SQL = f"""WITH {RATING_CHANGES_CTE}
SELECT user_id, movie_id, latest.rating AS previous_rating,
       coalesce(new_rating, latest.rating) AS rating, new_rating IS NOT NULL AS was_updated
FROM latest LEFT JOIN (SELECT * FROM changes WHERE op = 'update') USING (user_id, movie_id)"""

EVENT_OUTCOMES_SQL = f"""WITH {LIVE_RATINGS_CTE}, replayed AS (
    SELECT event_id, op, lag(rating) OVER pair AS rating_before,
           count(*) FILTER (op = 'add') OVER pair - (op = 'add')::INT AS adds_before
    FROM valid WINDOW pair AS (PARTITION BY user_id, movie_id ORDER BY event_time, event_id)
)
SELECT event_id,
       CASE WHEN op IS NULL THEN 'rejected' WHEN adds_before > 0 THEN 'overwritten'
            WHEN op = 'add' THEN 'inserted' ELSE 'ignored' END AS outcome,
       CASE WHEN adds_before > 0 THEN rating_before END AS previous_rating
FROM (SELECT DISTINCT event_id FROM rating_events) LEFT JOIN replayed USING (event_id)"""
