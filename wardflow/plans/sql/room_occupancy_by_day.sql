-- Rooms and stays holding each calendar day, per room type; open stays run to the end of 2024-01-01.
WITH s AS (
  SELECT x.room_id, r.room_type, x.admission_date AS a,
         coalesce(x.discharge_date, TIMESTAMP '2024-01-02 00:00:00') AS e
  FROM (SELECT DISTINCT * FROM admissions) x JOIN rooms r ON x.room_id = r.room_id
  WHERE x.admission_date IS NOT NULL
), h AS (
  SELECT room_id, room_type, CAST(a AS DATE) AS d0,
         CASE WHEN CAST(CAST(e AS DATE) AS TIMESTAMP) = e THEN CAST(e AS DATE) - 1 ELSE CAST(e AS DATE) END AS d1
  FROM s WHERE e > a
), d AS (
  SELECT room_id, room_type, unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS day FROM h
)
SELECT CAST(day AS DATE) AS day, room_type, CAST(count(DISTINCT room_id) AS BIGINT) AS rooms, CAST(count(*) AS BIGINT) AS stays
FROM d GROUP BY 1, 2
