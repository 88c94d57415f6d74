SELECT NULL::TEXT AS individual__c, application_id AS round_app_id, application_name AS round_app_name,
       application_date, 'Org ' || site_short_name AS accepted_school, grade,
       if(isnan(home_lat), NULL, home_lat) AS students_home__latitude__s,
       if(isnan(home_lon), NULL, home_lon) AS students_home__longitude__s,
       NULL::TEXT AS address, NULL::TEXT AS city__c, NULL::TEXT AS zip_code__c, NULL::TEXT AS gender__c,
       NULL::TEXT AS how_did_you_hear_about_us__c, parent_id, NULL::TEXT AS parent_uuid,
       priority_group AS preference_structure_verbiage, best_offer_rank AS program_rank,
       ((grade IN ('4', '5', '6')) IS TRUE)::INT AS summer_intensive,
       (DATE '2024-04-10' - DATE '2024-04-04')::INT AS days_since_offer,
       ((best_offer_rank = 1) IS TRUE)::INT AS accepted_first_rank,
       ((priority_group IN ('Sibling Attending Same School', 'Sibling Attending Co-Located School',
                            'Child of Staff')) IS TRUE)::INT AS had_enrolled_sib
FROM current_offers WHERE has_current_offer
