-- uses: enriched_training_table
SELECT * REPLACE (nullif(id, '') AS id, nullif(grade, '') AS grade, nullif(school, '') AS school,
                  nullif(accepted_school, '') AS accepted_school, nullif(scholar_grade, '') AS scholar_grade)
FROM enriched_training_table
