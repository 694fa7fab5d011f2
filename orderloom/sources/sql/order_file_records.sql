WITH lines AS (
    SELECT file_id, unnest(texts) AS text, generate_subscripts(texts, 1) AS line_no
    FROM (SELECT file_id, string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS texts FROM order_files)
), fields AS (
    SELECT file_id, line_no,
           [nullif(if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM lines
    WHERE line_no > 1 AND text <> ''
), checked AS (
    SELECT file_id, line_no,
           CASE WHEN len(f) <> 6 THEN 'field_count'
                WHEN list_bool_or([NOT regexp_full_match(id, '[+-]?\d+(\.0)?') OR try_cast(id AS BIGINT) IS NULL
                                   FOR id IN [f[2], f[4]] IF id IS NOT NULL])
                  OR NOT regexp_full_match(f[5], '[+-]?(\d+\.?\d*|\.\d+)') THEN 'bad_number' END AS error,
           CASE WHEN error IS NULL THEN f END AS sound
    FROM fields
)
SELECT file_id, line_no, sound[1] AS order_id, sound[2]::BIGINT AS cust_id, sound[3] AS order_date,
       sound[4]::BIGINT AS prod_id, sound[5]::DOUBLE AS quantity, sound[6] AS status, error
FROM checked
