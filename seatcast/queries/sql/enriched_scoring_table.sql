-- uses: routed_offers
SELECT * EXCLUDE (listed_commute, has_route) FROM routed_offers
