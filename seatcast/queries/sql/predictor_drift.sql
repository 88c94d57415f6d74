-- uses: enriched_training_table enriched_scoring_table
SELECT predictor, level, count(yield) AS n_train, count(round_app_id) AS n_score,
       n_train / nullif((SELECT count(*) FROM enriched_training_table), 0) AS train_share,
       n_score / nullif((SELECT count(*) FROM enriched_scoring_table), 0) AS score_share,
       avg(yield) AS yield_rate
FROM (SELECT yield, round_app_id,
             unnest(['scholar_grade', 'school', 'days_since_offer', 'accepted_first_rank',
                     'had_enrolled_sib', 'commute_time', 'summer_intensive']) AS predictor,
             unnest([scholar_grade, school, days_since_offer::TEXT, accepted_first_rank::TEXT,
                     had_enrolled_sib::TEXT, (10 * floor(greatest(commute_time, 0) / 10))::INT::TEXT,
                     summer_intensive::TEXT]) AS level
      FROM (FROM enriched_training_table UNION ALL BY NAME FROM enriched_scoring_table))
GROUP BY predictor, level
