-- How late status changes arrive, per arrival date.
WITH u AS (
  SELECT *, epoch_us(recorded_at) - epoch_us(changed_at) AS d FROM (SELECT DISTINCT * FROM appointment_updates)
)
SELECT CAST(recorded_at AS DATE) AS arrival_date, CAST(count(*) AS BIGINT) AS changes,
       CAST(count(*) FILTER (WHERE d > 86400000000) AS BIGINT) AS late_changes,
       CAST(max(CAST(trunc(d / 3600000000.0) AS BIGINT)) AS BIGINT) AS max_delay_hours
FROM u GROUP BY 1
