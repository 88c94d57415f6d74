SELECT offer_id, application_id, offer_date,
       min(offer_date) OVER (PARTITION BY application_id) AS first_offer_date
FROM offers
