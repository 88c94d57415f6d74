-- uses: accepted_best_offers retained_enrollees
SELECT DISTINCT b.applicant_id, b.enrollee_id, o.priority_group, b.application_id, b.grade,
       b.accepted_school, b.first_offer_date,
       (r.enrollee_id IS NOT NULL)::INT AS yield,
       ((b.best_offer_rank = 1) IS TRUE)::INT AS accepted_first_rank,
       ((o.priority_group IN ('Sibling Attending Same School', 'Sibling Attending Co-Located School',
                              'Child of Staff')) IS TRUE)::INT AS had_enrolled_sib,
       ((b.grade IN ('5', '6')) IS TRUE)::INT AS summer_intensive,
       ((a.ell = 'Yes') IS TRUE)::INT AS ell_status,
       (a.homeless IS TRUE)::INT AS homeless_status
FROM accepted_best_offers b
JOIN applicants a ON a.applicant_id = b.applicant_id
LEFT JOIN offers o ON o.application_id = b.application_id AND o.program_rank = b.best_offer_rank
LEFT JOIN retained_enrollees r ON r.enrollee_id = b.enrollee_id
