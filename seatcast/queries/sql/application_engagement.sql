-- uses: eligible_applications parent_event_flags
SELECT application_name, event_parent_id,
       coalesce(max(orientation_rsvp), 0) AS orientation_rsvp,
       min(orientation_rsvp_date) AS orientation_rsvp_date,
       coalesce(max(orientation_checkin), 0) AS orientation_checkin,
       min(orientation_check_in_time) AS orientation_check_in_time,
       coalesce(max(community_support_day), 0) AS community_support_day,
       coalesce(max(new_family_day), 0) AS new_family_day,
       coalesce(max(attended) FILTER (bucket = 'Virtual Event'), 0) AS virtual_event_attended,
       coalesce(max(rsvp) FILTER (bucket = 'In-Person Event'), 0) AS in_person_event_rsvp,
       coalesce(max(attended) FILTER (bucket = 'In-Person Event'), 0) AS in_person_event_attended
FROM eligible_applications LEFT JOIN parent_event_flags ON event_parent_id = parent_id
GROUP BY application_name, event_parent_id
