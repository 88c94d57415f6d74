-- uses: segment_scores
SELECT segment, sum(yield)::BIGINT AS n_positive, sum(1 - yield)::BIGINT AS n_negative,
       (sum(yield * mid_rank) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM (SELECT *, rank() OVER (PARTITION BY segment ORDER BY score)
                + (count(*) OVER (PARTITION BY segment, score) - 1) / 2 AS mid_rank
      FROM segment_scores)
GROUP BY segment
