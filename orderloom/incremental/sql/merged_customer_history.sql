-- uses: customer_history
SELECT *, CASE WHEN valid_from >= DATE '2024-10-01' THEN 'inserted'
               WHEN valid_to >= DATE '2024-10-01' THEN 'closed' ELSE 'kept' END AS action
FROM customer_history
