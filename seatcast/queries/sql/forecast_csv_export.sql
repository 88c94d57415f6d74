-- uses: scored_offers
SELECT individual__c, nullif(round_app_id, '') AS round_app_id, nullif(round_app_name, '') AS round_app_name,
       application_date, nullif(school, '') AS future_accepted_school__school_name,
       nullif(grade, '') AS future_grade, students_home__latitude__s, students_home__longitude__s,
       NULL::TEXT AS address__c, city__c, zip_code__c, gender__c, how_did_you_hear_about_us__c,
       nullif(parent_id, '') AS parent_id, parent_uuid,
       nullif(preference_structure_verbiage, '') AS preference_structure_verbiage,
       boro_int, census_tract_int, commute_time, program_rank, NULL::TEXT AS verified_parent,
       probability AS probability_attending_5_days, days_since_offer, had_enrolled_sib, summer_intensive,
       first_driver, second_driver, third_driver, yield_bucket, '2024-04-10' AS ds
FROM scored_offers
