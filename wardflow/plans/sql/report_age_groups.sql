-- Completed years of age at 2024-01-01 and the age group.
WITH m AS (
  SELECT *, (year(DATE '2024-01-01') - year(birth_date)) * 12 + month(DATE '2024-01-01') - month(birth_date) AS mo,
         day(DATE '2024-01-01') AS da, day(birth_date) AS db
  FROM patients
), f AS (
  SELECT *, CASE WHEN mo > 0 AND da < db THEN mo - 1 WHEN mo < 0 AND db < da THEN mo + 1 ELSE mo END AS fm FROM m
), y AS (
  SELECT *, CAST(CASE WHEN fm >= 0 THEN fm // 12 ELSE -((-fm) // 12) END AS INTEGER) AS age FROM f
)
SELECT patient_id, first_name, last_name, birth_date, age,
       CASE WHEN age < 18 THEN 'Pediátrico' WHEN age BETWEEN 18 AND 65 THEN 'Adulto' ELSE 'Tercera Edad (Riesgo)' END AS age_group
FROM y
