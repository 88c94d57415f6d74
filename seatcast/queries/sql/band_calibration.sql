-- uses: scorecard_outcomes
SELECT yield_bucket, count(score) AS n_rows, count(*) FILTER (yield = 1) AS n_yields,
       avg(score) AS mean_score, avg(yield) AS actual_rate
FROM (VALUES ('0-10%', -1, 0.1), ('10-20%', 0.1, 0.2), ('20-40%', 0.2, 0.4), ('40-60%', 0.4, 0.6),
             ('60-80%', 0.6, 0.8), ('>80%', 0.8, 1)) AS bands(yield_bucket, low, high)
LEFT JOIN scorecard_outcomes ON score > low AND score <= high
GROUP BY yield_bucket
