-- uses: enriched_scoring_table
-- The saved stumps. Each contribution is the row's leaf minus the tree's mean leaf.
WITH explained AS (
    SELECT *,
           if(scholar_grade = 'K', 0.375, -0.25)::DOUBLE - 0.0625 AS shap_scholar_grade,
           if(school = 'Pooled MS', -0.5, 0.125)::DOUBLE + 0.03125 AS shap_school,
           if(days_since_offer <= 14, 0.125, -0.375)::DOUBLE AS shap_days_since_offer,
           if(accepted_first_rank = 1, 0.5, -0.5)::DOUBLE AS shap_accepted_first_rank,
           if(had_enrolled_sib = 1, 1, -0.25)::DOUBLE - 0.0625 AS shap_had_enrolled_sib,
           if(commute_time <= 20, 0.375, -0.375)::DOUBLE + if(commute_time <= 45, 0.125, -0.875) + 0.125
               AS shap_commute_time,
           if(summer_intensive = 1, -0.25, 0)::DOUBLE + 0.0625 AS shap_summer_intensive,
           (0.0625 + 0.0625 - 0.03125 + 0.0625 - 0.125 - 0.0625)::DOUBLE AS base_value,
           ['scholar_grade', 'school', 'days_since_offer', 'accepted_first_rank', 'had_enrolled_sib',
            'commute_time', 'summer_intensive'] AS predictors,
           [shap_scholar_grade, shap_school, shap_days_since_offer, shap_accepted_first_rank,
            shap_had_enrolled_sib, shap_commute_time, shap_summer_intensive] AS contributions
    FROM enriched_scoring_table),
ranked AS (
    SELECT *, base_value + list_sum(contributions) AS margin,
           if(grade = '4', 0.5, 1) / (1 + exp(-margin)) AS probability,
           list_grade_up([[-abs(contributions[place]), place] FOR place IN range(1, 8)]) AS places
    FROM explained)
SELECT *, (probability > 0.5)::INT AS predicted,
       CASE WHEN probability > 0.8 THEN '>80%' WHEN probability > 0.6 THEN '60-80%'
            WHEN probability > 0.4 THEN '40-60%' WHEN probability > 0.2 THEN '20-40%'
            WHEN probability > 0.1 THEN '10-20%' ELSE '0-10%' END AS yield_bucket,
       predictors[places[1]] AS first_driver, predictors[places[2]] AS second_driver,
       predictors[places[3]] AS third_driver
FROM ranked
