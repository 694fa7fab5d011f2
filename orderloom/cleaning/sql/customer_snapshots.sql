-- Snapshots with their day read and empty text as null.
SELECT cust_id,
       CASE WHEN regexp_full_match(created_at, '\d{1,2}/\d{1,2}/\d{4}') AND created_at NOT LIKE '%/0000'
            THEN try_strptime(created_at, '%m/%d/%Y')::DATE END AS created_at,
       nullif(country, '') AS country, nullif(region, '') AS region, nullif(cust_type, '') AS cust_type,
       nullif(zip, '') AS zip, nullif(active, '') AS active
FROM raw_customers
WHERE cust_id IS NOT NULL
