-- uses: enriched_training_table
WITH leaves AS (
    SELECT yield,
           [if(accepted_first_rank = 1, 0.5, -0.5), if(had_enrolled_sib = 1, 1, -0.25),
            if(commute_time <= 20, 0.375, -0.375), if(scholar_grade = 'K', 0.375, -0.25),
            if(commute_time <= 45, 0.125, -0.875), if(school = 'Pooled MS', -0.5, 0.125),
            if(days_since_offer <= 14, 0.125, -0.375), if(summer_intensive = 1, -0.25, 0)]::DOUBLE[] AS leaf
    FROM enriched_training_table),
staged AS (
    SELECT n_trees::INT AS n_trees, yield, 1 / (1 + exp(-0.0625 - list_sum(leaf[:n_trees]))) AS score,
           count(*) AS n
    FROM leaves, range(1, 9) AS stages(n_trees) GROUP BY ALL),
areas AS (
    SELECT n_trees, sum(p.n * q.n * (1 + sign(p.score - q.score)) / 2) / sum(p.n * q.n) AS auc
    FROM staged p JOIN staged q USING (n_trees) WHERE p.yield = 1 AND q.yield = 0 GROUP BY n_trees)
SELECT n_trees, sum(n)::BIGINT AS n_rows, auc, sum(n * ((score > 0.5)::INT <> yield)::INT) / sum(n) AS error,
       -sum(n * ln(if(yield = 1, score, 1 - score))) / sum(n) AS log_loss
FROM staged LEFT JOIN areas USING (n_trees) GROUP BY n_trees, auc
