-- uses: segment_scores
SELECT segment, count(*) AS n_rows, avg((predicted = yield)::INT) AS accuracy,
       avg((predicted <> yield)::INT) AS error, -avg(ln(if(yield = 1, p, 1 - p))) AS log_loss,
       sum(pow(score - yield, 2)) AS squared_error
FROM (SELECT *, least(greatest(score, 1e-9), 1 - 1e-9) AS p FROM segment_scores) GROUP BY segment
