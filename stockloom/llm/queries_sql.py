"""Brute-force reference implementations of the deduplication and search queries, in DuckDB SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

LINE_DEDUP_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
trimmed AS (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines),
windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER onwards AS last_line,
        [content, lead(content, 1) OVER onwards, lead(content, 2) OVER onwards] AS contents
    FROM trimmed WHERE content <> '' WINDOW onwards AS (PARTITION BY doc_id ORDER BY number)
),
later AS (
    SELECT * FROM windows WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
),
covered AS (SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS gone FROM later)
SELECT doc_id, count(number) AS n_lines, count(gone) AS n_removed,
    CASE WHEN count(number) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') END AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, number) GROUP BY doc_id
"""

NEAR_DUPLICATE_CLUSTERS_SQL = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS number, len(parts) AS n_words
    FROM (SELECT doc_id, {_WORDS_SQL.format(_ASCII_LOWER_SQL)} AS parts FROM documents)
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER onwards, lead(word, 2) OVER onwards) AS shingle
    FROM words WINDOW onwards AS (PARTITION BY doc_id ORDER BY number)
    QUALIFY row_number() OVER onwards <= greatest(n_words - 2, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

SUBSTRING_DEDUP_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS number, len(parts) AS n_words
    FROM (SELECT doc_id, {_WORDS_SQL.format("text")} AS parts FROM documents)
),
windows AS (
    SELECT doc_id, number, string_agg(word, ' ') OVER onwards AS run FROM words
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY number + 12 <= n_words
),
later AS (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)),
covered AS (SELECT DISTINCT doc_id, unnest(generate_series(number, number + 12)) AS number, true AS gone FROM later)
SELECT doc_id, count(number) AS n_words, count(gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY number) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN covered USING (doc_id, number) GROUP BY doc_id
"""

TOP_K_INNER_PRODUCT_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""
