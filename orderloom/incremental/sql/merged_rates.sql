-- uses: white_space, clean_rates, rate_file_quotes
SELECT rate_date, currency, rate_to_usd, file_id
FROM (
    SELECT * FROM clean_rates
    UNION ALL BY NAME
    SELECT try_cast(q.rate_date AS DATE) AS rate_date, conversion AS rate_to_usd, file_id, landed_at, src_pos,
           upper(trim(nullif(currency, ''), (FROM white_space))) AS currency
    FROM rate_file_quotes q JOIN rate_files USING (file_id)
    WHERE regexp_full_match(q.rate_date, '\d{4}-\d\d-\d\d') AND try_cast(q.rate_date AS DATE) >= DATE '0001-01-01'
)
QUALIFY row_number() OVER (PARTITION BY rate_date, currency ORDER BY landed_at NULLS FIRST, file_id, src_pos) = 1
