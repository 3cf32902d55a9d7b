-- Share of each department's appointments that were cancelled.
WITH x AS (
  SELECT d.department_id, count(*) AS n, count(*) FILTER (WHERE a.status = 'Cancelada') AS c
  FROM (SELECT DISTINCT * FROM appointments) a JOIN doctors d ON a.doctor_id = d.doctor_id
  GROUP BY d.department_id
)
SELECT dep.department_id, dep.name, CAST(coalesce(x.n, 0) AS BIGINT) AS appointments,
       CAST(coalesce(x.c, 0) AS BIGINT) AS cancelled,
       CASE WHEN coalesce(x.n, 0) > 0 THEN CAST(round(CAST(x.c AS DECIMAL(20,0)) * 100 / x.n, 2) AS DECIMAL(5,2)) END AS cancel_rate
FROM departments dep LEFT JOIN x ON dep.department_id = x.department_id
