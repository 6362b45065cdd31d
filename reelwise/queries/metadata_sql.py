"""DuckDB reference SQL for the movie selection and metadata store queries."""

from reelwise.queries.loading_sql import RECORDS_CTE

SELECTED_MOVIES_CTE = """selected AS (
    SELECT split_part(genres, '|', 1) AS genre, movie_id, external_id,
           count(*) OVER (PARTITION BY genre) AS candidate_count
    FROM movies JOIN movie_links USING (movie_id)
    WHERE genres IS NOT NULL AND external_id IS NOT NULL AND genre <> '(no genres listed)'
    QUALIFY row_number() OVER (PARTITION BY genre ORDER BY movie_id) <= 48
)"""

GENRE_QUOTA_SQL = f"""WITH {SELECTED_MOVIES_CTE}
SELECT genre, list(movie_id ORDER BY movie_id) AS movie_ids,
       list(external_id ORDER BY movie_id) AS external_ids, candidate_count
FROM selected GROUP BY genre, candidate_count"""

FETCH_PLAN_SQL = f"""WITH {SELECTED_MOVIES_CTE}, needed AS (
    SELECT DISTINCT external_id, page_kind,
           'https://films.example/title/tt' || external_id || '/' || suffix AS url
    FROM selected, (VALUES ('title', ''), ('plot', 'plotsummary')) kinds(page_kind, suffix)
)
SELECT external_id, page_kind, url, count(page_id) AS fetch_count,
       NOT coalesce(last(http_status = 200 AND html IS NOT NULL ORDER BY fetched_at, page_id),
                    false) AS is_due
FROM needed LEFT JOIN movie_pages USING (url) GROUP BY external_id, page_kind, url"""

COMPACTED_RECORDS_SQL = f"""WITH {RECORDS_CTE}
SELECT external_id, title, release_year, poster, score, summary, runtime, genres, record_id,
       is_complete, count(*) OVER (PARTITION BY external_id) AS record_count
FROM records
QUALIFY row_number() OVER (
    PARTITION BY external_id ORDER BY is_complete DESC, record_id DESC) = 1"""
