-- Budget, gross and profit totals per distinct listed country ('' excluded).
WITH eff AS (
    SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1
), b AS (
    SELECT data.filmId AS film_id, data.countries AS countries,
           regexp_replace(budget.budget, '[0-9 ]', '', 'g') AS token,
           TRY_CAST(regexp_replace(budget.budget, '[^0-9]', '', 'g') AS DOUBLE) AS amount,
           coalesce(budget.grossWorld, 0) + coalesce(budget.grossRu, 0) + coalesce(budget.grossUsa, 0) AS gross
    FROM eff
    WHERE budget.budget IS NOT NULL
      AND coalesce(budget.grossWorld, budget.grossRu, budget.grossUsa) IS NOT NULL
), c AS (
    SELECT *, CASE token WHEN '' THEN 'USD' WHEN '$' THEN 'USD' WHEN '€' THEN 'EUR' WHEN '¥' THEN 'JPY'
                         WHEN '£' THEN 'GBP' WHEN 'руб.' THEN 'RUB' ELSE token END AS currency
    FROM b
    WHERE token NOT IN ('UAH','COP','RUR','IRR','TWD','VEB','FIM','FRF','DEM','ATS','ITL','ARS','NGN','CLP',
                        'BGL','ESP','JMD','IEP','BEF')
      AND amount IS NOT NULL
), p AS (
    SELECT c.film_id, c.countries, c.amount * r.usd_per_unit AS budget_usd, c.gross,
           c.gross - c.amount * r.usd_per_unit AS profit
    FROM c JOIN rates r ON r.currency = c.currency
), e AS (
    SELECT DISTINCT p.film_id, t.c.country AS country, budget_usd, gross, profit
    FROM p, unnest(p.countries) AS t(c)
    WHERE t.c.country IS NOT NULL AND t.c.country <> ''
)
SELECT country, count(*) AS n_films, sum(budget_usd) AS total_budget_usd, CAST(sum(gross) AS BIGINT) AS total_gross,
       sum(profit) AS total_profit
FROM e GROUP BY country
