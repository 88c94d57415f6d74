SELECT application_id, applicant_id,
       CASE WHEN status IS DISTINCT FROM 'Submitted' THEN 'not_submitted'
            WHEN ineligibility_reason IN ('Age - Too Old', 'Age - Too Young', 'Test Application',
                                          'Ineligible', 'Duplicate', 'No Proof') THEN 'ineligible'
            WHEN record_type IS NULL OR record_type = 'EXCLUDED' THEN 'record_type'
            WHEN archived IS NOT FALSE THEN 'archived'
            ELSE 'eligible' END AS verdict
FROM applications
