-- uses: application_eligibility
SELECT * FROM applications
WHERE application_id IN (SELECT application_id FROM application_eligibility WHERE verdict = 'eligible')
