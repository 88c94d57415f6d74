-- uses: training_table
SELECT dimension, level, count(*) AS n_offers, sum(yield)::BIGINT AS n_yields, avg(yield) AS yield_rate
FROM (SELECT yield, unnest(['accepted_school', 'grade', 'utm_source_bucketing', 'all']) AS dimension,
             unnest([accepted_school, grade, utm_source_bucketing, 'all']) AS level
      FROM training_table)
GROUP BY dimension, level
