-- uses: season_history
SELECT as_of, count(yield) AS n_offers, count(*) FILTER (yield = 1) AS n_yields,
       count(*) FILTER (uniform_ordered_date <= as_of) AS n_uniform_ordered, avg(yield) AS yield_rate,
       avg(as_of - first_offer_date) AS mean_days_since_offer
FROM (SELECT DATE '2023-03-07' + 7 * week::INT AS as_of FROM range(23) AS weeks(week))
LEFT JOIN season_history ON first_offer_date <= as_of
GROUP BY as_of
