-- A full run with the merged rates.
-- uses: flag_order_faults, clean_products, merged_rates
SELECT order_id, cust_id, l.prod_id, order_ts, order_date, status, quantity, p.currency, price, rate_to_usd,
       round_even(price * rate_to_usd * 10000, 0) / 10000 AS unit_price_usd,
       round_even(unit_price_usd * quantity * 10000, 0) / 10000 AS revenue_usd,
       is_faulty, fault_reason, is_valid_sale
FROM flag_order_faults l
LEFT JOIN clean_products p ON p.prod_id = l.prod_id
ASOF LEFT JOIN merged_rates r ON r.currency = p.currency AND order_date >= rate_date
