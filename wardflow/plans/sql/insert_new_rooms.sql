-- Rooms plus the five listed rooms with keys after the largest room_id.
WITH v(ord, room_number, room_type, daily_rate) AS (
  VALUES (0, 'F-101', 'General', 120.00), (1, 'F-102', 'General', 120.00), (2, 'F-103', 'Privada', 250.50),
         (3, 'F-104', 'UCI', 450.00), (4, 'F-105', 'UCI', 450.00)
)
SELECT room_id, room_number, room_type, daily_rate FROM rooms
UNION ALL
SELECT CAST((SELECT coalesce(max(room_id), 0) FROM rooms) + 1 + ord AS BIGINT), room_number, room_type, CAST(daily_rate AS DECIMAL(10,2))
FROM v WHERE NOT EXISTS (SELECT 1 FROM rooms r JOIN v w ON r.room_number = w.room_number)
