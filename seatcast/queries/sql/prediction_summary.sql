-- uses: segment_scores
SELECT segment, count(*) AS n_rows, avg(score) AS mean_score, min(score) AS min_score,
       max(score) AS max_score, sum(score) AS expected_yields, sum(yield)::BIGINT AS actual_yields,
       avg(yield) AS actual_rate
FROM segment_scores GROUP BY segment
