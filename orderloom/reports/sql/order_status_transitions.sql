-- uses: standard_deliveries
WITH events AS (
    SELECT DISTINCT order_id, prod_id, status, changed_at
    FROM standard_deliveries
    WHERE order_id IS NOT NULL AND prod_id IS NOT NULL AND status IS NOT NULL AND changed_at IS NOT NULL
), moves AS (
    SELECT lag(status) OVER line AS from_status, status AS to_status,
           epoch(changed_at - lag(changed_at) OVER line) AS seconds
    FROM events
    WINDOW line AS (PARTITION BY order_id, prod_id
                    ORDER BY changed_at, list_position(['created', 'paid', 'shipped', 'cancelled'], status), status)
)
SELECT from_status, to_status, count(*) AS move_count, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM moves
WHERE from_status <> to_status
GROUP BY ALL
