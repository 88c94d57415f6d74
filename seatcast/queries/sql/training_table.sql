-- uses: season_history
SELECT first_offer_date, uniform_ordered_date, applicant_id AS id,
       latitude AS students_home__latitude__s, longitude AS students_home__longitude__s,
       grade, accepted_school, summer_intensive, yield,
       (DATE '2023-04-11' - first_offer_date)::INT AS days_since_offer,
       ((uniform_ordered_date <= DATE '2023-04-11') IS TRUE)::INT AS uniform_ordered,
       accepted_first_rank, had_enrolled_sib, ell_status, homeless_status, orientation_rsvp,
       total_orientation_rsvps, orientation_checkin, virtual_event_attended, in_person_event_attended,
       new_family_day, community_support_day, recruiter_full_name, utm_source_bucketing
FROM season_history WHERE first_offer_date <= DATE '2023-04-11'
