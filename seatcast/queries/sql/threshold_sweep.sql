-- uses: scorecard_outcomes
SELECT cut::INT AS threshold_pct,
       count(*) FILTER (score > cut / 100 AND yield = 1) AS tp,
       count(*) FILTER (score > cut / 100 AND yield = 0) AS fp,
       count(*) FILTER (score <= cut / 100 AND yield = 1) AS fn,
       count(*) FILTER (score <= cut / 100 AND yield = 0) AS tn,
       tp / greatest(tp + fn, 1) AS recall, fp / greatest(fp + tn, 1) AS false_positive_rate,
       tp / greatest(tp + fp, 1) AS "precision"
FROM range(1, 100) AS cuts(cut) LEFT JOIN scorecard_outcomes ON true GROUP BY cut
