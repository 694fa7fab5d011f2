-- uses: clean_orders, clean_customers
SELECT * FROM (VALUES
    ('customers', (SELECT count(*) FROM raw_customers),
        (SELECT count(*) FROM raw_customers WHERE (regexp_full_match(created_at, '\d{1,2}/\d{1,2}/\d{4}')
                                                   AND year(try_strptime(created_at, '%m/%d/%Y')) >= 1) IS NOT TRUE),
        (SELECT count(*) FROM clean_customers)),
    ('categories', (SELECT count(*) FROM raw_categories), 0, (SELECT count(*) FROM clean_categories)),
    ('products', (SELECT count(*) FROM raw_products), 0, (SELECT count(*) FROM clean_products)),
    ('rates', (SELECT count(*) FROM raw_rates), (SELECT count(*) FROM raw_rates) - (SELECT count(*) FROM dated_quotes),
        (SELECT count(*) FROM clean_rates)),
    ('orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) - count(order_ts) FROM standard_order_rows),
        (SELECT count(*) FROM clean_orders))
) feeds(feed, raw_rows, undated_rows, clean_rows)
