-- uses: dated_quotes
SELECT rate_date, currency, count(*) AS quote_count, first(conversion ORDER BY src_pos) AS kept_rate,
       last(conversion ORDER BY src_pos) AS last_rate, min(conversion) AS min_rate, max(conversion) AS max_rate
FROM dated_quotes
GROUP BY ALL
HAVING count(DISTINCT [conversion]) > 1
