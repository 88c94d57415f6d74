-- uses: registrations
SELECT event_parent_id, bucket,
       (bool_or(status IN ('rsvp_yes', 'checkin_yes', 'checkin_no')) IS TRUE)::INT AS rsvp,
       (bool_or(status IN ('checkin_yes', 'checkin_no')) IS TRUE)::INT AS attended,
       (bool_or(orientation AND came) IS TRUE)::INT AS orientation_checkin,
       min(checked_in) FILTER (orientation AND came) AS orientation_check_in_time,
       (bool_or(orientation AND status = 'rsvp_yes') IS TRUE)::INT AS orientation_rsvp,
       min(left(date_rsvped, 10)) FILTER (orientation AND status = 'rsvp_yes') AS orientation_rsvp_date,
       (bool_or(came AND starts_with(event_name, 'Community Support Day')) IS TRUE)::INT
           AS community_support_day,
       (bool_or(came AND NOT contains(event_name, 'Orientation')
                AND (contains(event_name, 'New Family') OR starts_with(event_name, 'Org'))) IS TRUE)::INT
           AS new_family_day
FROM registrations GROUP BY event_parent_id, bucket
