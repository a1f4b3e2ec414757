-- Profit in dollars of every film with usable financials, most profitable first (ties by id).
WITH eff AS (
    SELECT * FROM films QUALIFY row_number() OVER (PARTITION BY data.filmId ORDER BY _id) = 1
), b AS (
    SELECT data.filmId AS film_id, data.nameRu AS name,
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
    SELECT c.film_id, coalesce(c.name, 'None') || ' (' || CAST(c.film_id AS VARCHAR) || ')' AS film,
           c.amount * r.usd_per_unit AS budget_usd, CAST(c.gross AS BIGINT) AS gross,
           c.gross - c.amount * r.usd_per_unit AS profit
    FROM c JOIN rates r ON r.currency = c.currency
)
SELECT film_id, film, budget_usd, gross, profit,
       CAST(row_number() OVER (ORDER BY profit DESC, film_id) AS INTEGER) AS position
FROM p
