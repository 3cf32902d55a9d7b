-- Admissions in progress at 2023-07-01 12:00 with whole hours so far.
SELECT x.admission_id, x.patient_id, x.room_id, r.room_type,
       CAST(trunc((epoch_us(TIMESTAMP '2023-07-01 12:00:00') - epoch_us(x.admission_date)) / 3600000000.0) AS BIGINT) AS hours_so_far
FROM (SELECT DISTINCT * FROM admissions) x LEFT JOIN rooms r ON x.room_id = r.room_id
WHERE x.admission_date <= TIMESTAMP '2023-07-01 12:00:00'
  AND (x.discharge_date IS NULL OR x.discharge_date > TIMESTAMP '2023-07-01 12:00:00')
