-- uses: eligible_applications application_engagement
SELECT application_id, orientation_rsvp,
       greatest(orientation_rsvp, e.orientation_checkin) AS total_orientation_rsvps,
       if(record_key IS NULL, e.orientation_checkin, 1) AS orientation_checkin,
       virtual_event_attended, in_person_event_attended, new_family_day, community_support_day
FROM eligible_applications
JOIN application_engagement e USING (application_name)
LEFT JOIN (SELECT record_key FROM staff_sheets
           WHERE sheet = 'checkin' AND record_key IN (SELECT contact_id FROM contacts))
    ON record_key = parent_id
