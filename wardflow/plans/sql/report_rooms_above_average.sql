-- Rooms priced strictly above the exact mean rate of rooms of the same type.
SELECT r.room_number, r.room_type, r.daily_rate
FROM rooms r
JOIN (SELECT room_type, sum(daily_rate) AS s, count(*) AS n FROM rooms GROUP BY room_type) t
  ON r.room_type IS NOT DISTINCT FROM t.room_type
WHERE r.daily_rate * t.n > t.s
ORDER BY r.room_type, r.daily_rate DESC
