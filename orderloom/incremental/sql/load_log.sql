-- uses: order_file_records
WITH files AS (
    SELECT file_id, file_name, first(file_id) OVER (PARTITION BY body ORDER BY landed_at, file_id) AS original,
           CASE WHEN coalesce(body, '') = '' THEN 'empty' WHEN original <> file_id THEN 'duplicate' ELSE 'loaded' END
               AS outcome
    FROM order_files
)
SELECT file_id, file_name, outcome, CASE WHEN outcome = 'duplicate' THEN original END AS duplicate_of,
       count(line_no) FILTER (outcome = 'loaded' AND error IS NULL) AS rows_loaded,
       count(error) FILTER (outcome = 'loaded') AS rows_rejected
FROM files LEFT JOIN order_file_records USING (file_id)
GROUP BY ALL
