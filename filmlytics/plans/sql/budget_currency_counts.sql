-- Per budget currency: films, denylisted, priced and the dollar total of priced ones.
WITH eff AS (
    SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1
), b AS (
    SELECT regexp_replace(budget.budget, '[0-9 ]', '', 'g') AS token,
           TRY_CAST(regexp_replace(budget.budget, '[^0-9]', '', 'g') AS DOUBLE) AS amount
    FROM eff WHERE budget.budget IS NOT NULL
), c AS (
    SELECT *,
           CASE token WHEN '' THEN 'USD' WHEN '$' THEN 'USD' WHEN '€' THEN 'EUR' WHEN '¥' THEN 'JPY'
                      WHEN '£' THEN 'GBP' WHEN 'руб.' THEN 'RUB' ELSE token END AS currency,
           token IN ('UAH','COP','RUR','IRR','TWD','VEB','FIM','FRF','DEM','ATS','ITL','ARS','NGN','CLP',
                     'BGL','ESP','JMD','IEP','BEF') AS denylisted
    FROM b
), p AS (
    SELECT c.currency, c.denylisted, CASE WHEN NOT c.denylisted THEN c.amount * r.usd_per_unit END AS budget_usd
    FROM c LEFT JOIN rates r ON r.currency = c.currency
)
SELECT currency, count(*) AS n_films, count(*) FILTER (WHERE denylisted) AS n_denylisted,
       count(budget_usd) AS n_priced, sum(budget_usd) AS total_usd
FROM p GROUP BY currency
