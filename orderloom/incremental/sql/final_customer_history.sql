-- The history of the exported and the delivered snapshots together.
-- replaces: raw_customers with all_customer_snapshots
-- uses: customer_history
SELECT * FROM customer_history
