-- uses: scorecard_outcomes
WITH grid AS (
    SELECT point::INT AS point, h, low - 3 * h + point * (high - low + 6 * h) / 199 AS x
    FROM (SELECT stddev_samp(score) * pow(count(*), -0.2) AS h, min(score) AS low, max(score) AS high
          FROM scorecard_outcomes), range(200) AS points(point)
    WHERE low < high)
SELECT point, x, avg(exp(-pow((x - score) / h, 2) / 2) / h / sqrt(2 * pi())) AS density
FROM grid, scorecard_outcomes GROUP BY point, x
