-- uses: scored_offers
SELECT school, predictor, count(*) AS n_offers, avg(value) AS mean_contribution,
       avg(abs(value)) AS mean_abs_contribution, count(*) FILTER (predictor = first_driver) AS n_first,
       count(*) FILTER (predictor IN (first_driver, second_driver, third_driver)) AS n_top_three
FROM (SELECT *, unnest(predictors) AS predictor, unnest(contributions) AS value FROM scored_offers)
GROUP BY school, predictor
