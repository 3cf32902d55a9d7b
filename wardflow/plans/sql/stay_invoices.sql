WITH stays AS (
  SELECT DISTINCT admission_id, patient_id, s.room_id, r.room_number, r.daily_rate, admission_date,
    (epoch_us(discharge_date) - epoch_us(admission_date)) // 86400000000 AS days
  FROM admissions s JOIN rooms r ON r.room_id = s.room_id WHERE discharge_date >= admission_date),
periods AS (SELECT admission_id, room_number, daily_rate, admission_date + INTERVAL 1 DAY * unnest(range(days)) AS begins FROM stays),
offers AS (
  SELECT * FROM room_updates WHERE room_type IN ('General', 'UCI', 'Privada') AND daily_rate >= 0 AND length(room_number) <= 10),
charges AS (
  SELECT p.admission_id, coalesce(
    (SELECT arg_max(o.daily_rate, (o.received_at, o.change_id)) FROM offers o WHERE o.room_number = p.room_number AND o.received_at <= p.begins),
    p.daily_rate) AS charge
  FROM periods p),
sums AS (SELECT admission_id, sum(charge) AS amount FROM charges GROUP BY admission_id)
SELECT admission_id, patient_id, room_id, days::BIGINT AS days, coalesce(amount, 0)::DECIMAL(20,2) AS amount
FROM stays LEFT JOIN sums USING (admission_id)
