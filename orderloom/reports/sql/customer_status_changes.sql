-- uses: customer_history
WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(valid_from)), max(valid_from), INTERVAL 1 MONTH))::DATE AS month
    FROM customer_history
), months AS (
    SELECT month, count(*) FILTER (h.version = 1) AS new_customers,
           count(*) FILTER (p.is_active AND NOT h.is_active) AS deactivations,
           count(*) FILTER (NOT p.is_active AND h.is_active) AS reactivations
    FROM calendar LEFT JOIN customer_history h ON date_trunc('month', h.valid_from) = month
    LEFT JOIN customer_history p ON p.customer_id = h.customer_id AND p.version = h.version - 1
    GROUP BY ALL
)
SELECT *,
       (SELECT count(*) FROM customer_history
        WHERE is_active AND valid_from <= last_day(month) AND (is_current OR valid_to > last_day(month)))
           AS active_at_month_end
FROM months
