-- uses: customer_history, final_customer_history
SELECT later.*,
       CASE WHEN earlier.version IS NULL THEN 'inserted'
            WHEN later IS NOT DISTINCT FROM earlier THEN 'kept' ELSE 'changed' END AS action
FROM final_customer_history later
LEFT JOIN customer_history earlier ON earlier.customer_id = later.customer_id AND earlier.valid_from = later.valid_from
