-- Top 15 departments by whole-day stay revenue of their doctors' discharged admissions.
WITH appts AS (SELECT DISTINCT * FROM appointments),
adm AS (SELECT DISTINCT * FROM admissions),
completed AS (
  SELECT d.department_id, count(*) AS n
  FROM appts a JOIN doctors d ON a.doctor_id = d.doctor_id
  WHERE a.status = 'Completada'
  GROUP BY d.department_id
),
revenue AS (
  SELECT d.department_id,
         sum(CAST(trunc((epoch_us(x.discharge_date) - epoch_us(x.admission_date)) / 86400000000.0) AS BIGINT) * r.daily_rate) AS rev
  FROM adm x JOIN rooms r ON x.room_id = r.room_id JOIN doctors d ON x.doctor_id = d.doctor_id
  WHERE x.discharge_date IS NOT NULL AND x.admission_date IS NOT NULL
  GROUP BY d.department_id
)
SELECT dep.name AS department_name, dep.location,
       CAST(coalesce(c.n, 0) AS BIGINT) AS completed_appointments,
       CASE WHEN coalesce(r.rev, 0) < 0 THEN '-' ELSE '' END || '$' ||
         regexp_replace(format('{:,.2f}', abs(CAST(coalesce(r.rev, 0) AS DECIMAL(38,2)))), '^0\.', '.') AS revenue
FROM departments dep
LEFT JOIN completed c ON dep.department_id = c.department_id
LEFT JOIN revenue r ON dep.department_id = r.department_id
ORDER BY r.rev DESC NULLS LAST, dep.department_id
LIMIT 15
