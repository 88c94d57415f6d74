SELECT *, left(regexp_replace(contact_ref, '^[^:]*:', ''), 50) AS event_parent_id,
       CASE WHEN contains(lower(event_name), 'uniform') THEN 'Uniform Fitting'
            WHEN contains(lower(event_name), 'orientation') THEN 'Orientation'
            WHEN ends_with(lower(event_type), 'webinars') OR lower(event_name) = 'welcome broadcast'
                THEN 'Virtual Event'
            WHEN lower(event_name) = 'summer intensive' THEN 'Summer Intensive'
            ELSE 'In-Person Event' END AS bucket,
       status = 'checkin_yes' AS came,
       event_name = 'Org Orientation' AND event_type = 'Prospective Family In-Person Events' AS orientation
FROM event_log
