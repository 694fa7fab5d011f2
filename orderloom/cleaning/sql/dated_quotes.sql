-- uses: white_space
SELECT src_pos, try_cast(rate_date AS DATE) AS rate_date,
       upper(trim(nullif(currency, ''), (FROM white_space))) AS currency, conversion
FROM raw_rates r
WHERE regexp_full_match(r.rate_date, '\d{4}-\d\d-\d\d') AND try_cast(r.rate_date AS DATE) >= DATE '0001-01-01'
