"""DuckDB reference SQL for the catalog queries."""

from reelwise.queries.loading_sql import CATALOG, CLEAN_RATINGS_CTE

ALIGNED_LINKS_SQL = """
SELECT coalesce(m.movie_id, l.movie_id) AS movie_id, title, genres, external_id, alt_id,
       m.movie_id IS NOT NULL AS in_movies, l.movie_id IS NOT NULL AS in_links
FROM movies m FULL JOIN movie_links l ON l.movie_id = m.movie_id"""

ID_PROBLEMS_SQL = """
SELECT problem, movie_id, count(*) AS row_count
FROM (
    SELECT 'rated_not_listed' AS problem, movie_id FROM ratings ANTI JOIN movies USING (movie_id)
    UNION ALL
    SELECT 'linked_not_listed', movie_id FROM movie_links ANTI JOIN movies USING (movie_id)
    UNION ALL
    SELECT 'feedback_not_listed', movie_id FROM rating_events ANTI JOIN movies USING (movie_id)
    UNION ALL
    SELECT 'listed_not_linked', movie_id FROM movies ANTI JOIN movie_links USING (movie_id)
    UNION ALL
    SELECT 'listed_not_rated', movie_id FROM movies ANTI JOIN ratings USING (movie_id)
)
WHERE movie_id IS NOT NULL GROUP BY problem, movie_id"""

CATALOG_SQL = f"WITH {CATALOG} SELECT * FROM catalog"

CATALOG_GAPS_SQL = f"""WITH {CATALOG}, {CLEAN_RATINGS_CTE}
SELECT m.movie_id,
       CASE WHEN m.title IS NULL OR m.genres IS NULL THEN 'incomplete_listing'
            WHEN l.external_id IS NULL THEN 'no_link'
            WHEN l.external_id NOT IN (SELECT external_id FROM records) THEN 'no_record'
            ELSE 'incomplete_record' END AS reason,
       (SELECT count(*) FROM clean WHERE clean.movie_id = m.movie_id) AS rating_count
FROM movies m LEFT JOIN movie_links l ON l.movie_id = m.movie_id
WHERE m.movie_id NOT IN (SELECT movie_id FROM catalog)"""

CATALOG_CARDS_SQL = f"""WITH {CATALOG}
SELECT movie_id, title || ' - (' || release_year || ')' AS heading,
       printf('%.2f', coalesce(score, 0)) AS score_text,
       substring(summary, 1, 100) || '...' AS teaser,
       coalesce(array_to_string(genres, ' | '), '') AS genre_text
FROM catalog"""

RELEASED_1990_TO_2009_SQL = f"""WITH {CATALOG}
SELECT movie_id, title, try_cast(regexp_extract(release_year, '^[0-9]{{4}}') AS INT) AS year, genres
FROM catalog WHERE year BETWEEN 1990 AND 2009"""
