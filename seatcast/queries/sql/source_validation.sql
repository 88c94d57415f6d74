WITH keyed AS (
    SELECT 'applicants' AS table_name, [applicant_id] AS key, t::TEXT AS whole FROM applicants t
    UNION ALL SELECT 'contacts', [contact_id], t::TEXT FROM contacts t
    UNION ALL SELECT 'applications', [application_id], t::TEXT FROM applications t
    UNION ALL SELECT 'offers', [offer_id], t::TEXT FROM offers t
    UNION ALL SELECT 'staff_sheets', [sheet, record_key], t::TEXT FROM staff_sheets t
    UNION ALL SELECT 'daily_status', [enrollee_id::TEXT, status_date::TEXT], t::TEXT FROM daily_status t
    UNION ALL SELECT 'enrollee_info', [enrollee_id::TEXT], t::TEXT FROM enrollee_info t
    UNION ALL SELECT 'event_log', [contact_ref, event_name], t::TEXT FROM event_log t
    UNION ALL SELECT 'current_offers', [application_id], t::TEXT FROM current_offers t
    UNION ALL SELECT 'sites', [site_id], t::TEXT FROM sites t
    UNION ALL SELECT 'tracts', [boro_int::TEXT, census_tract_int::TEXT], t::TEXT FROM tracts t
    UNION ALL SELECT 'commutes', [boro_int::TEXT, census_tract_int::TEXT, site_code], t::TEXT FROM commutes t)
SELECT table_name, count(*) AS n_rows, count(*) FILTER (list_count(key) < len(key)) AS null_keys,
       n_rows - null_keys - count(DISTINCT key) FILTER (list_count(key) = len(key)) AS repeated_keys,
       n_rows - count(DISTINCT whole) AS repeated_rows
FROM keyed GROUP BY table_name
