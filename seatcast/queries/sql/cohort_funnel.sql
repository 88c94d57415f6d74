-- uses: eligible_applications accepted_best_offers training_table
WITH accepted AS (FROM applicants WHERE offer_status = 'Accepted' AND NOT archived)
SELECT 1 AS step, 'all' AS stage, count(*) AS n_applicants FROM applicants
UNION ALL SELECT 2, 'accepted', count(*) FROM accepted
UNION ALL SELECT 3, 'eligible', count(*) FROM accepted SEMI JOIN eligible_applications USING (applicant_id)
UNION ALL SELECT 4, 'linked', count(DISTINCT applicant_id) FROM accepted_best_offers
UNION ALL SELECT 5, 'offered', count(DISTINCT applicant_id) FROM accepted_best_offers
          WHERE first_offer_date <= DATE '2023-04-11'
UNION ALL SELECT 6, 'in_cohort', count(DISTINCT id) FROM training_table
UNION ALL SELECT 7, 'attended', count(DISTINCT id) FROM training_table WHERE yield = 1
