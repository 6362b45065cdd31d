"""DuckDB reference SQL for the CSV import queries."""

PARSED_LINES_CTE = r"""split_lines AS (
    SELECT *,
           regexp_extract(file_name, '/(ratings|tags|movies|links)\.csv$', 1) AS kind,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS is_well_quoted,
           [CASE WHEN t LIKE '"%' THEN replace(t[2:-2], '""', '"') ELSE t END
            FOR t IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM csv_lines WHERE line_no <> 1 AND line_text <> ''
), typed_lines AS (
    SELECT *,
           [if(regexp_full_match(t, '[0-9]+'), try_cast(t AS BIGINT), NULL) FOR t IN f] AS ids,
           CASE WHEN regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?')
                THEN try_cast(f[3] AS DOUBLE) END AS rating,
           kind IN ('ratings', 'tags') AS has_user
    FROM split_lines WHERE kind <> ''
), parsed AS (
    SELECT *,
           CASE WHEN NOT is_well_quoted THEN 'quoting'
                WHEN len(f) <> if(has_user, 4, 3) THEN 'field_count'
                WHEN ids[1] IS NULL OR (has_user AND ids[2] IS NULL) THEN 'id'
                WHEN kind = 'ratings' AND coalesce(rating, 0) NOT BETWEEN 0.5 AND 5 THEN 'rating'
           END AS reason
    FROM typed_lines
)"""

QUARANTINED_LINES_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT line_id, file_name, line_no, line_text, reason FROM parsed WHERE reason IS NOT NULL"""

IMPORTED_RATINGS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT ids[1] AS user_id, ids[2] AS movie_id, rating
FROM parsed WHERE kind = 'ratings' AND reason IS NULL"""

IMPORTED_MOVIES_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT ids[1] AS movie_id, nullif(f[2], '') AS title, nullif(f[3], '') AS genres
FROM parsed WHERE kind = 'movies' AND reason IS NULL"""

IMPORTED_LINKS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT ids[1] AS movie_id, nullif(f[2], '') AS external_id, nullif(f[3], '') AS alt_id
FROM parsed WHERE kind = 'links' AND reason IS NULL"""

IMPORTED_TAGS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT ids[1] AS user_id, ids[2] AS movie_id, nullif(f[3], '') AS tag,
       to_timestamp(CASE WHEN length(f[4]) <= 10 THEN ids[4] END) AS tagged_at
FROM parsed WHERE kind = 'tags' AND reason IS NULL"""
