-- uses: application_channels eligible_applications labelled_offers
SELECT utm_source_bucketing, count(DISTINCT c.application_id) AS n_applications,
       count(DISTINCT e.application_id) AS n_eligible, count(DISTINCT l.application_id) AS n_accepted,
       count(DISTINCT l.application_id) FILTER (yield = 1) AS n_attended,
       n_attended / nullif(n_accepted, 0) AS yield_rate
FROM application_channels c
LEFT JOIN eligible_applications e ON e.application_id = c.application_id
LEFT JOIN labelled_offers l ON l.application_id = c.application_id
GROUP BY utm_source_bucketing
