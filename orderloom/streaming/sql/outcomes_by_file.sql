-- uses: order_file_records
WITH records AS (
    SELECT file_id,
           CASE WHEN error IS NOT NULL THEN 'malformed'
                WHEN (regexp_full_match(order_date, '\d{1,2}/\d{1,2}/\d{4} ([01]?\d|2[0-3]):\d\d')
                      AND year(try_strptime(order_date, '%m/%d/%Y %H:%M')) >= 1) IS NOT TRUE THEN 'undated'
                WHEN cust_id IN (SELECT cust_id FROM raw_customers)
                 AND prod_id IN (SELECT prod_id FROM raw_products)
                 AND isfinite(quantity) AND quantity >= 1 AND quantity = floor(quantity) THEN 'accepted'
                ELSE 'faulty' END AS outcome
    FROM order_file_records
)
SELECT file_id, count(*) FILTER (outcome = 'malformed') AS malformed_rows,
       count(*) FILTER (outcome = 'undated') AS undated_rows, count(*) FILTER (outcome = 'faulty') AS faulty_rows,
       count(*) FILTER (outcome = 'accepted') AS accepted_rows
FROM records
GROUP BY ALL
