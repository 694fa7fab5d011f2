-- uses: dim_customer, dim_product, dim_date, fact_order_line
SELECT 'dim_customer' AS table_name, count(*) AS row_count, count(DISTINCT [customer_id]) AS key_count FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), count(DISTINCT [product_id]) FROM dim_product
UNION ALL SELECT 'dim_currency_rate', count(*), count(DISTINCT (rate_date, currency)) FROM clean_rates
UNION ALL SELECT 'dim_date', count(*), count(DISTINCT date_key) FROM dim_date
UNION ALL SELECT 'fact_order_line', count(*), count(DISTINCT order_line_id) FROM fact_order_line
