-- uses: flag_order_faults, clean_customers
SELECT DISTINCT order_date, region, cust_id
FROM flag_order_faults JOIN clean_customers USING (cust_id)
WHERE fault_reason IS NULL AND status <> 'cancelled'
