-- The sound records of the loaded files, as a change feed in the order of landing.
-- uses: order_file_records, load_log
SELECT order_id, cust_id, order_date, prod_id, quantity, status, landed_at AS changed_at, landed_at AS delivered_at,
       {'file_id': file_id, 'line_no': line_no} AS delivery_id
FROM order_file_records JOIN load_log USING (file_id) JOIN order_files USING (file_id)
WHERE outcome = 'loaded' AND error IS NULL
