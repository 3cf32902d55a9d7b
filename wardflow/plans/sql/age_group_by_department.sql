-- Distinct patients with completed appointments per department and age group at 2024-01-01.
WITH m AS (
  SELECT patient_id, (year(DATE '2024-01-01') - year(birth_date)) * 12 + month(DATE '2024-01-01') - month(birth_date) AS mo,
         day(DATE '2024-01-01') AS da, day(birth_date) AS db
  FROM patients
), f AS (
  SELECT *, CASE WHEN mo > 0 AND da < db THEN mo - 1 WHEN mo < 0 AND db < da THEN mo + 1 ELSE mo END AS fm FROM m
), ages AS (
  SELECT patient_id, CASE WHEN fm >= 0 THEN fm // 12 ELSE -((-fm) // 12) END AS age FROM f
)
SELECT d.department_id,
       CASE WHEN g.age < 18 THEN 'Pediátrico' WHEN g.age BETWEEN 18 AND 65 THEN 'Adulto' ELSE 'Tercera Edad (Riesgo)' END AS age_group,
       CAST(count(DISTINCT a.patient_id) AS BIGINT) AS patients
FROM appointments a
JOIN ages g ON a.patient_id = g.patient_id
JOIN doctors d ON a.doctor_id = d.doctor_id
JOIN departments dep ON d.department_id = dep.department_id
WHERE a.status = 'Completada'
GROUP BY 1, 2
