-- uses: dim_date
WITH days AS (
    SELECT date_key, count(order_ts) AS row_count
    FROM dim_date LEFT JOIN standard_order_rows ON order_date = date_key
    GROUP BY ALL
), baselines AS (
    SELECT d.*, earlier.row_count AS earlier_rows
    FROM days d LEFT JOIN (FROM days WHERE row_count > 0) earlier
        ON dayofweek(earlier.date_key) = dayofweek(d.date_key) AND earlier.date_key < d.date_key
    QUALIFY row_number() OVER (PARTITION BY d.date_key ORDER BY earlier.date_key DESC) <= 4
)
SELECT date_key AS order_date, row_count, median(earlier_rows) AS usual_rows
FROM baselines
GROUP BY ALL
HAVING row_count = 0 OR row_count < 0.5 * usual_rows
