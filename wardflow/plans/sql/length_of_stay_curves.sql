WITH stays AS (
  SELECT DISTINCT admission_id, room_type, admission_date, least(coalesce(discharge_date, TIMESTAMP '9999-12-31'), TIMESTAMP '2023-10-01') AS until,
    coalesce(discharge_date <= TIMESTAMP '2023-10-01', false) AS over
  FROM admissions JOIN rooms USING (room_id)
  WHERE admission_date <= TIMESTAMP '2023-10-01' AND (discharge_date IS NULL OR discharge_date >= admission_date)),
lengths AS (SELECT room_type, (epoch_us(until) - epoch_us(admission_date)) // 86400000000 AS day, over FROM stays),
days AS (SELECT room_type, day, count(*) AS ended FROM lengths WHERE over GROUP BY ALL),
risk AS (SELECT d.*, (SELECT count(*) FROM lengths l WHERE l.room_type = d.room_type AND l.day >= d.day) AS at_risk FROM days d)
SELECT room_type, day::BIGINT AS day, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY room_type ORDER BY day) AS still_in
FROM risk
