-- uses: customer_states
WITH days AS (
    SELECT *, (country, region, customer_type, zip, is_active) AS state
    FROM customer_states
    WHERE created_at IS NOT NULL
    QUALIFY step = max(step) OVER (PARTITION BY cust_id, created_at)
), changes AS (
    SELECT * FROM days QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cust_id ORDER BY created_at)
)
SELECT cust_id AS customer_id, row_number() OVER timeline AS version, created_at AS valid_from,
       lead(created_at) OVER timeline AS valid_to, valid_to IS NULL AS is_current,
       country, region, customer_type, zip, is_active
FROM changes
WINDOW timeline AS (PARTITION BY cust_id ORDER BY created_at)
