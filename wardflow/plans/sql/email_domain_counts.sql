-- Patients per normalised email domain.
WITH e AS (SELECT lower(trim(email)) AS e FROM patients),
d AS (SELECT CASE WHEN strpos(e, '@') > 0 AND substr(e, strpos(e, '@') + 1) <> '' THEN substr(e, strpos(e, '@') + 1) END AS domain FROM e)
SELECT domain, CAST(count(*) AS BIGINT) AS patients FROM d GROUP BY domain
