-- Emails ending in @example.com moved to @hospital-central.org.
SELECT patient_id, dni, first_name, last_name, birth_date, gender,
       CASE WHEN suffix(email, '@example.com') THEN replace(email, '@example.com', '@hospital-central.org') ELSE email END AS email
FROM patients
