-- Every raw order row in its standard spelling, with the text as it was written.
-- uses: white_space
SELECT if(regexp_full_match(id, 'A-\d+'), 'A-' || regexp_extract('00' || id[3:], '^0*(\d{3,})$', 1), id) AS order_id,
       cust_id, prod_id, order_ts, order_ts::DATE AS order_date,
       lower(trim(nullif(r.status, ''), (FROM white_space))) AS status,
       quantity, (nullif(r.order_id, ''), r.order_date, nullif(r.status, '')) AS spelling
FROM (
    SELECT *, trim(nullif(order_id, ''), (FROM white_space)) AS id,
           CASE WHEN regexp_full_match(order_date, '\d{1,2}/\d{1,2}/\d{4} ([01]?\d|2[0-3]):\d\d')
                 AND order_date NOT LIKE '%/0000 %'
                THEN try_strptime(order_date, '%m/%d/%Y %H:%M') END AS order_ts
    FROM raw_orders
) r
