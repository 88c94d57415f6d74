-- uses: eligible_applications first_offer_dates
SELECT DISTINCT a.applicant_id, c.enrollee_id, p.application_id, p.application_name, p.parent_id,
       p.grade, s.site_name AS accepted_school, a.best_offer_rank, f.first_offer_date
FROM applicants a
JOIN offers o ON o.offer_id = a.best_offer_id
JOIN first_offer_dates f ON f.offer_id = o.offer_id
JOIN eligible_applications p ON p.application_id = o.application_id AND p.applicant_id = a.applicant_id
JOIN contacts c ON c.applicant_id = a.applicant_id
LEFT JOIN sites s ON s.site_id = o.site_id
WHERE a.offer_status = 'Accepted' AND NOT a.archived
