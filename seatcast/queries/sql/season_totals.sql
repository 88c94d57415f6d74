-- uses: training_table scored_offers
SELECT 'last' AS season, count(*) AS n_offers, sum(yield)::DOUBLE AS yields, avg(yield) AS yield_rate
FROM training_table
UNION ALL
SELECT 'current', count(*), sum(probability), avg(probability) FROM scored_offers
