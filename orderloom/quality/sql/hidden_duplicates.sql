-- uses: standard_order_rows
SELECT * EXCLUDE (spelling), count(*) AS raw_rows, count(DISTINCT spelling) AS spellings
FROM standard_order_rows
WHERE order_ts IS NOT NULL
GROUP BY ALL
HAVING spellings > 1
