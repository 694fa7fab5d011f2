"""Reference DuckDB SQL for the corpus queries, used to cross-check results against a second engine.

These queries favour clarity over scalability. The remaining queries are checked by brute force.
"""

_ASCII_LOWER_SQL = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NUMBERED_DOCUMENTS_SQL = "SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text FROM documents"

EXACT_DUPLICATES = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS length,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER preferred AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER preferred = 1 AS kept, text_sha256
FROM digests
WINDOW preferred AS (PARTITION BY text_sha256 ORDER BY length DESC, doc_id NULLS LAST)
"""

COMMON_LINE_REMOVAL = rf"""
WITH lines AS (
    SELECT row, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM ({_NUMBERED_DOCUMENTS_SQL}))
), keyed AS (
    SELECT *, regexp_replace({_ASCII_LOWER_SQL.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT row) OVER (PARTITION BY key) >= 10 AS is_common FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_common) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT is_common), '')) AS kept_sha256
FROM judged
GROUP BY row, doc_id
"""
