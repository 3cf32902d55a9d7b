-- Rooms merged with the last valid offer per room number; new numbers keyed after the largest room_id.
WITH valid AS (
  SELECT * FROM room_updates
  WHERE room_type IN ('General', 'UCI', 'Privada') AND daily_rate IS NOT NULL AND daily_rate >= 0
    AND length(room_number) <= 10
), w AS (
  SELECT room_number, room_type, daily_rate FROM (
    SELECT *, row_number() OVER (PARTITION BY room_number ORDER BY received_at DESC, change_id DESC) AS rn FROM valid
  ) WHERE rn = 1
)
SELECT r.room_id, r.room_number, coalesce(w.room_type, r.room_type) AS room_type,
       CASE WHEN w.room_number IS NOT NULL THEN w.daily_rate ELSE r.daily_rate END AS daily_rate
FROM rooms r LEFT JOIN w ON r.room_number = w.room_number
UNION ALL
SELECT CAST((SELECT max(room_id) FROM rooms) + row_number() OVER (ORDER BY w.room_number) AS BIGINT), w.room_number, w.room_type, w.daily_rate
FROM w WHERE w.room_number NOT IN (SELECT room_number FROM rooms)
