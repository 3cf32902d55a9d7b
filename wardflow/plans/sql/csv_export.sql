-- Admissions, every row as stored, after a CSV round trip.
SELECT * FROM admissions
