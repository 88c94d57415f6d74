-- uses: accepted_best_offers registrations
SELECT applicant_id, first_offer_date,
       count(*) FILTER (came AND checked_in::DATE < first_offer_date) AS n_before_offer,
       count(*) FILTER (came AND checked_in::DATE <= DATE '2023-04-11') AS n_known,
       count(*) FILTER (came AND checked_in::DATE > DATE '2023-04-11') AS n_later,
       count(*) FILTER (came AND checked_in IS NULL) AS n_undated
FROM (SELECT DISTINCT applicant_id, first_offer_date, parent_id FROM accepted_best_offers)
LEFT JOIN registrations ON event_parent_id = parent_id
GROUP BY applicant_id, first_offer_date
