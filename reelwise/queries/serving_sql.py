"""DuckDB reference SQL for the app collections export query."""

from reelwise.queries.catalog_sql import CATALOG_SQL
from reelwise.queries.scoring_sql import PUBLISHED_LISTS_SQL

APP_COLLECTIONS_SQL = f"""
SELECT 'movies' AS collection, movie_id AS doc_id, * EXCLUDE (movie_id) FROM ({CATALOG_SQL})
UNION ALL BY NAME
SELECT 'recommendations' AS collection, user_id AS doc_id, recommendations
FROM ({PUBLISHED_LISTS_SQL})"""
