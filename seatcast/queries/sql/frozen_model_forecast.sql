-- uses: scored_offers
SELECT round_app_id, school, grade, margin, probability, predicted, yield_bucket FROM scored_offers
