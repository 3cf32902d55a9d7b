-- Daily rates raised by room type.
SELECT room_id, room_number, room_type,
       CAST(round(daily_rate * CASE WHEN room_type = 'UCI' THEN 1.15 WHEN room_type = 'Privada' THEN 1.10 ELSE 1.05 END, 2) AS DECIMAL(10,2)) AS daily_rate
FROM rooms
