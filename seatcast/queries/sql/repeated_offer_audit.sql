-- uses: enriched_training_table labelled_offers application_channels application_event_features
-- uses: site_commute_times
SELECT id, n_rows,
       (SELECT count(*) FROM labelled_offers WHERE applicant_id = r.id) AS n_labelled,
       (SELECT count(*) FROM application_channels
        WHERE application_id = a.application_id
          AND utm_source_bucketing <> 'Field Team Quick App') AS n_channels,
       (SELECT count(*) FROM application_event_features
        WHERE application_id = a.application_id) AS n_event_rows,
       greatest((SELECT count(*) FROM site_commute_times
                 WHERE boro_int = r.boro_int AND census_tract_int = r.census_tract_int
                   AND site_name = r.accepted_school), 1) AS n_commutes
FROM (SELECT id, boro_int, census_tract_int, accepted_school, count(*) AS n_rows
      FROM enriched_training_table GROUP BY ALL HAVING n_rows > 1) r
JOIN (SELECT DISTINCT applicant_id, application_id FROM labelled_offers) a ON a.applicant_id = r.id
