"""DuckDB reference SQL for the browsing queries, using brute-force matching over all movies."""

from reelwise.queries.catalog_sql import CATALOG_CARDS_SQL
from reelwise.queries.loading_sql import CATALOG, LIVE_RATINGS_CTE

REQUESTS_CTE = rf"""{CATALOG}, asked AS (
    SELECT *, coalesce(page_no, 1)::BIGINT AS page,
           lower(regexp_replace(coalesce(search_text, ''), '[^\pL\pN_]', '', 'g')) AS term
    FROM browse_requests
), tried AS NOT MATERIALIZED (
    SELECT request_id, user_id, genre, page, movie_id, title,
           list_contains(genres, genre) AS in_genre,
           contains(lower(title), term) AS in_title,
           contains(lower(regexp_replace(title, '[^\pL\pN_]', '', 'g')), term) AS in_stripped_title
    FROM asked, catalog
)"""

GENRE_OR_TITLE_CTE = (
    "matches AS (SELECT * FROM tried WHERE if(genre IS NULL, in_title, in_genre))"
)

GENRE_AND_TITLE_CTE = """matches AS (
    SELECT * FROM tried WHERE (genre IS NULL OR in_genre) AND in_stripped_title
)"""

PAGINATION_CTE = """shown AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY movie_id) AS position,
           count(*) OVER (PARTITION BY request_id) AS total_matches
    FROM matches QUALIFY (position + 7) // 8 = page
)"""

CATALOG_PAGES_SQL = f"""WITH {CATALOG}
SELECT movie_id, title, row_number() OVER (ORDER BY movie_id) AS position,
       (position + 7) // 8 AS page_no, (count(*) OVER () + 7) // 8 AS page_count
FROM catalog"""

GENRE_PAGES_SQL = f"""WITH {CATALOG}, menu AS (
    SELECT unnest(['comedy', 'action', 'drama', 'animation', 'documentary', 'sci-fi', 'adventure',
                   'crime', 'horror', 'children', 'uncategories', 'fantasy', 'thriller', 'mystery',
                   'romance', 'western', 'musical', 'war', 'film-noir']) AS genre
)
SELECT genre, movie_id, title, row_number() OVER (PARTITION BY genre ORDER BY movie_id) AS position,
       (position + 7) // 8 AS page_no, count(*) OVER (PARTITION BY genre) AS total_matches
FROM catalog JOIN menu ON list_contains(genres, genre)"""

FIRST_PAGE_OF_DRAMAS_SQL = f"""WITH {CATALOG}, cards AS ({CATALOG_CARDS_SQL})
SELECT cards.*, count(*) OVER () AS total_matches, (count(*) OVER () + 7) // 8 AS page_count
FROM cards JOIN catalog USING (movie_id)
WHERE list_contains(genres, 'drama') AND contains(lower(title), 'a')
ORDER BY movie_id LIMIT 8"""

TITLE_MATCHES_SQL = f"""WITH {REQUESTS_CTE}
SELECT term, movie_id, title
FROM (SELECT DISTINCT term FROM asked WHERE search_text IS NOT NULL)
JOIN catalog ON contains(lower(title), term)"""

SERVED_PAGES_SQL = f"""WITH {REQUESTS_CTE}, {GENRE_OR_TITLE_CTE}, {PAGINATION_CTE}
SELECT request_id, position, movie_id, title, total_matches FROM shown"""

PAGES_WITHIN_GENRE_SQL = f"""WITH {REQUESTS_CTE}, {GENRE_AND_TITLE_CTE}, {PAGINATION_CTE}
SELECT request_id, position, movie_id, title, total_matches FROM shown"""

PAGER_TOTALS_SQL = f"""WITH {REQUESTS_CTE}, {GENRE_OR_TITLE_CTE}, {PAGINATION_CTE}, counts AS (
    SELECT request_id,
           (SELECT count(*) FROM matches m WHERE m.request_id = a.request_id) AS total_matches,
           (SELECT count(*) FROM shown s WHERE s.request_id = a.request_id)::INT AS shown
    FROM asked a
)
SELECT request_id, total_matches, (total_matches + 7) // 8 AS page_count, shown FROM counts"""

STARRED_PAGES_SQL = f"""WITH {REQUESTS_CTE}, {GENRE_OR_TITLE_CTE}, {PAGINATION_CTE}, {LIVE_RATINGS_CTE}
SELECT request_id, position, user_id, movie_id, rating AS stars
FROM shown LEFT JOIN live USING (user_id, movie_id) WHERE user_id IS NOT NULL"""
