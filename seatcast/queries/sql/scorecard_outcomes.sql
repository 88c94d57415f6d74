-- uses: applicant_homes retained_enrollees
SELECT applicant_id, if(ell = 'Yes', 'ell', 'other') AS segment,
       ((applicant_id IN (SELECT applicant_id FROM contacts JOIN retained_enrollees USING (enrollee_id)))
            IS TRUE)::INT AS yield,
       1 / (1 + exp(0.8 - if(best_offer_rank = 1, 1.5, 0) - if(uniform_ordered_date IS NULL, 0, 1.2)
                    + 3 * sqrt(pow(latitude - 40.776676, 2) + pow(longitude + 73.971321, 2)))) AS score,
       (score > 0.5)::INT AS predicted
FROM applicant_homes WHERE offer_status = 'Accepted' AND NOT archived
