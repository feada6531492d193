"""Brute-force reference queries for near-duplicate detection, in DuckDB SQL."""

_COMPONENTS_CTE = """
reached(id, other) AS (SELECT id, id FROM items UNION SELECT id, b FROM reached JOIN links ON other = a),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

DOCUMENT_DUPLICATES = rf"""
WITH RECURSIVE
texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
words AS (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id AS id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS gram
    FROM words QUALIFY place <= greatest(n_words - 5, 0)
),
items AS (SELECT doc_id AS id, count(gram) AS size FROM documents LEFT JOIN shingles ON id = doc_id GROUP BY doc_id),
common AS (SELECT x.id AS a, y.id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (gram) GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN items x ON x.id = a JOIN items y ON y.id = b
    WHERE 100 * shared >= 80 * (x.size + y.size - shared)
),
{_COMPONENTS_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id FROM items JOIN components USING (id)
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE
items AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    FROM items WHERE len([1 FOR x IN vector IF isfinite(x)]) = len(vector) AND len([1 FOR x IN vector IF x <> 0]) > 0
),
links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y USING (label)
    WHERE x.id <> y.id AND list_cosine_similarity(x.vector, y.vector) >= 0.98
),
{_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, id = component_id AS kept
FROM components
"""
