-- uses: accepted_best_offers retained_enrollees
SELECT ((best_offer_rank = 1) IS TRUE)::INT AS accepted_first_rank, count(*) AS n_offers,
       count(days_active) AS n_yields, n_yields / n_offers AS yield_rate
FROM accepted_best_offers LEFT JOIN retained_enrollees USING (enrollee_id)
WHERE first_offer_date <= DATE '2023-04-11' GROUP BY accepted_first_rank
