-- uses: enriched_training_table enriched_scoring_table
SELECT boro_int, census_tract_int, count(yield) AS last_offers, count(*) FILTER (yield = 1) AS last_yields,
       avg(yield) AS last_rate, avg(commute_time) AS mean_commute, coalesce(max(n), 0) AS open_offers
FROM (SELECT DISTINCT boro_int, census_tract_int FROM tracts)
LEFT JOIN enriched_training_table USING (boro_int, census_tract_int)
LEFT JOIN (SELECT boro_int, census_tract_int, count(*) AS n FROM enriched_scoring_table GROUP BY ALL)
    USING (boro_int, census_tract_int)
GROUP BY boro_int, census_tract_int
