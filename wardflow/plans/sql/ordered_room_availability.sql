-- A room is free from the order itself or from the first end of a stay after it that no other stay covers.
WITH stays AS (
  SELECT DISTINCT room_id, admission_date AS s, coalesce(discharge_date, TIMESTAMP '9999-12-31 23:59:59') AS e
  FROM admissions WHERE admission_date < coalesce(discharge_date, TIMESTAMP '9999-12-31 23:59:59')),
orders AS (
  SELECT order_id, ordered_at, (SELECT min(room_id) FROM rooms r WHERE r.room_number = o.room_number) AS room_id FROM admission_orders o),
moments AS (
  SELECT order_id, room_id, ordered_at AS moment FROM orders WHERE room_id IS NOT NULL
  UNION SELECT order_id, o.room_id, e FROM orders o JOIN stays s ON s.room_id = o.room_id AND e > ordered_at AND e < TIMESTAMP '9999-12-31'),
free AS (
  SELECT order_id, min(moment) AS free_from FROM moments m
  WHERE NOT EXISTS (SELECT 1 FROM stays s WHERE s.room_id = m.room_id AND s.s <= m.moment AND s.e > m.moment) GROUP BY order_id)
SELECT order_id, room_id, CASE WHEN room_id IS NOT NULL THEN coalesce(free_from = ordered_at, false) END AS is_free, free_from
FROM orders LEFT JOIN free USING (order_id)
