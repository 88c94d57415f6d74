-- uses: scored_offers
SELECT round_app_id, first_driver, second_driver, third_driver FROM scored_offers
