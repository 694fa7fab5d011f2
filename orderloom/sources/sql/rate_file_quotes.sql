WITH elements AS (
    SELECT file_id, generate_subscripts(rates, 1) - 1 AS src_pos, unnest(rates) AS rate
    FROM (SELECT file_id, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS rates FROM rate_files)
)
SELECT file_id, src_pos,
       CASE WHEN json_type(rate, 'date') = 'VARCHAR' THEN rate ->> 'date' END AS rate_date,
       CASE WHEN json_type(rate, 'currency') = 'VARCHAR' THEN rate ->> 'currency' END AS currency,
       CASE WHEN json_type(rate, 'conversion') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (rate ->> 'conversion')::DOUBLE END AS conversion
FROM elements
