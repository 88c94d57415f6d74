-- uses: enriched_scoring_table
-- The worth of all sixteen sets of known predictors. Bits 1, 2, 4 and 8 of a set stand for the
-- grade, the rank, the sibling flag and the commute.
WITH patterns AS (
    SELECT DISTINCT (scholar_grade = 'K') IS TRUE AS kindergarten, accepted_first_rank,
           had_enrolled_sib, commute_time
    FROM enriched_scoring_table),
chances AS (
    SELECT patterns.*, known,
           if(known & 2 > 0, accepted_first_rank, 550 / 1000) AS ranked,
           if(known & 4 > 0, had_enrolled_sib, 120 / 550) AS sibling,
           if(known & 1 > 0, kindergarten::INT, 120 / 320) AS young,
           if(known & 8 > 0, (commute_time <= 30)::INT, 90 / 120) AS to_30,
           if(known & 8 > 0, (commute_time <= 20)::INT, 220 / 430) AS to_20,
           if(known & 8 > 0, (commute_time <= 35)::INT, 320 / 450) AS to_35,
           if(known & 8 > 0, (commute_time <= 60)::INT, 100 / 130) AS to_60
    FROM patterns, range(16) AS sets(known)),
games AS (
    SELECT kindergarten, accepted_first_rank, had_enrolled_sib, commute_time,
           list(ranked * (sibling * (to_30 * 2.1 + (1 - to_30) * 1.2)
                          + (1 - sibling) * (to_20 * 1.1 + (1 - to_20) * 0.4))
                + (1 - ranked) * (to_35 * (young * 0.2 - (1 - young) * 0.3)
                                  - (1 - to_35) * (to_60 * 0.9 + (1 - to_60) * 1.5))
                ORDER BY known) AS worth
    FROM chances GROUP BY ALL),
shared AS (
    SELECT *, [list_sum([(worth[known + bit + 1] - worth[known + 1]) / [4, 12, 12, 4][bit_count(known) + 1]
                         FOR known IN range(16) IF known & bit = 0])
               FOR bit IN [1, 2, 4, 8]] AS shapley
    FROM games)
SELECT round_app_id, worth[16] AS margin, worth[1] AS base_value, shapley[1] AS shap_scholar_grade,
       shapley[2] AS shap_accepted_first_rank, shapley[3] AS shap_had_enrolled_sib,
       shapley[4] AS shap_commute_time
FROM enriched_scoring_table JOIN shared USING (accepted_first_rank, had_enrolled_sib, commute_time)
WHERE kindergarten = ((scholar_grade = 'K') IS TRUE)
