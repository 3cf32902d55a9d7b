-- Each patient's email and the text after its first '@'.
SELECT patient_id, email,
       CASE WHEN strpos(email, '@') > 0 THEN substr(email, strpos(email, '@') + 1) END AS domain
FROM patients
