WITH cells AS (
    SELECT 'raw_orders' AS table_name, to_json(t) AS cells FROM raw_orders t
    UNION ALL SELECT 'raw_customers', to_json(t) FROM raw_customers t
    UNION ALL SELECT 'raw_products', to_json(t) FROM raw_products t
    UNION ALL SELECT 'raw_categories', to_json(t) FROM raw_categories t
    UNION ALL SELECT 'raw_rates', to_json(t) FROM raw_rates t
), names AS (
    SELECT table_name, column_name
    FROM information_schema.columns
    WHERE table_name IN ('raw_orders', 'raw_customers', 'raw_products', 'raw_categories', 'raw_rates')
      AND column_name <> 'src_pos'
)
SELECT table_name, column_name, count(cells) AS row_count,
       count(cells) - count(nullif(cells ->> column_name, '')) AS null_count,
       count(DISTINCT nullif(cells ->> column_name, '')) AS distinct_count
FROM names LEFT JOIN cells c USING (table_name)
GROUP BY ALL
