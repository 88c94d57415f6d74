-- uses: numeric_model_table enriched_scoring_table
SELECT round_app_id, accepted_school,
       list_concat([accepted_first_rank, had_enrolled_sib, if(grade = 'K', '0', grade)::INT, commute_time],
                   [((name = accepted_school) IS TRUE)::DOUBLE FOR name IN schools]) AS features
FROM enriched_scoring_table,
     (SELECT list_sort(list(DISTINCT school)) AS schools FROM numeric_model_table)
WHERE regexp_full_match(grade, 'K|[0-9]{1,2}')
