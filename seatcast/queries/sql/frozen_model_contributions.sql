-- uses: scored_offers
SELECT round_app_id, margin, base_value, COLUMNS('^shap_') FROM scored_offers
