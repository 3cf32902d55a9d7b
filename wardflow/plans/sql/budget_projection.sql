-- Base rate, 16% tax and total per room.
SELECT CAST(row_number() OVER (ORDER BY room_id, room_number) AS BIGINT) AS projection_id, room_number,
       daily_rate AS base_rate,
       CAST(round(daily_rate * 0.16, 2) AS DECIMAL(10,2)) AS tax_amount,
       CAST(daily_rate + CAST(round(daily_rate * 0.16, 2) AS DECIMAL(10,2)) AS DECIMAL(10,2)) AS total_estimated
FROM rooms
