-- uses: labelled_offers application_channels application_event_features applicant_homes
SELECT *
FROM labelled_offers
JOIN application_channels USING (application_id)
JOIN application_event_features USING (application_id)
JOIN applicant_homes USING (applicant_id)
WHERE utm_source_bucketing <> 'Field Team Quick App'
  AND (first_offer_date >= DATE '2023-05-01'
       OR accepted_school IS NOT NULL
          AND accepted_school NOT IN (SELECT site_name FROM sites WHERE late_opening))
