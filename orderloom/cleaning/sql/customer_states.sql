-- A customer's normalised state after each snapshot.
-- uses: white_space, customer_snapshots
SELECT cust_id, created_at,
       row_number() OVER so_far AS step,
       upper(trim(last_value(country IGNORE NULLS) OVER so_far, (FROM white_space))) AS country,
       lower(trim(last_value(region IGNORE NULLS) OVER so_far, (FROM white_space))) AS region,
       lower(trim(last_value(cust_type IGNORE NULLS) OVER so_far, (FROM white_space))) AS customer_type,
       last_value(zip IGNORE NULLS) OVER so_far AS zip,
       coalesce(lower(trim(last_value(active IGNORE NULLS) OVER so_far, (FROM white_space))) = 'y', false) AS is_active
FROM customer_snapshots s
WINDOW so_far AS (
    PARTITION BY cust_id
    ORDER BY created_at NULLS LAST, s.country NULLS FIRST, s.region NULLS FIRST, s.cust_type NULLS FIRST,
             s.zip NULLS FIRST, s.active NULLS FIRST
)
