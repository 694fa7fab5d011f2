-- uses: clean_rates
WITH quotes AS (
    SELECT * FROM clean_rates WHERE currency IS NOT NULL
), days AS (
    SELECT currency,
           unnest(generate_series(min(rate_date), (SELECT max(rate_date) FROM quotes), INTERVAL 1 DAY))::DATE AS day
    FROM quotes
    GROUP BY currency
)
SELECT d.currency, day AS rate_date, q.rate_date AS quoted_on, rate_to_usd, day - q.rate_date AS age_days
FROM days d ASOF JOIN quotes q ON q.currency = d.currency AND day >= q.rate_date
