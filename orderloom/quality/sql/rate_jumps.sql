-- uses: clean_rates
WITH quotes AS (SELECT * FROM clean_rates WHERE currency IS NOT NULL AND rate_to_usd IS NOT NULL)
SELECT q.*, p.rate_date AS previous_date, p.rate_to_usd AS previous_rate,
       q.rate_to_usd / nullif(p.rate_to_usd, 0) - 1 AS change
FROM quotes q ASOF LEFT JOIN quotes p ON p.currency = q.currency AND q.rate_date > p.rate_date
WHERE abs(change) > 0.02 OR q.rate_to_usd <= 0
