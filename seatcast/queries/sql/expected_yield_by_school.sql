-- uses: scored_offers
SELECT accepted_school, grade, count(*) AS n_offers, sum(probability) AS expected_yields,
       avg(probability) AS expected_rate, sum(predicted)::BIGINT AS n_likely
FROM scored_offers GROUP BY accepted_school, grade
