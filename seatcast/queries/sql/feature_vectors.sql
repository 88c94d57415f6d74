-- uses: enriched_training_table enriched_scoring_table category_vocabulary
WITH grades AS (FROM category_vocabulary WHERE feature = 'scholar_grade'),
     schools AS (FROM category_vocabulary WHERE feature = 'school')
SELECT cohort, id, label,
       [coalesce(grades.code, (SELECT count(*) FROM grades)),
        coalesce(schools.code, (SELECT count(*) FROM schools)),
        days_since_offer, accepted_first_rank, had_enrolled_sib, commute_time, summer_intensive]::DOUBLE[]
           AS features
FROM (SELECT *, 'train' AS cohort, yield AS label FROM enriched_training_table
      UNION ALL BY NAME
      SELECT *, 'score' AS cohort, round_app_id AS id FROM enriched_scoring_table)
LEFT JOIN grades ON grades.level = scholar_grade
LEFT JOIN schools ON schools.level = school
