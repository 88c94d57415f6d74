-- uses: contact_channels
SELECT application_id, recruiter_first || ' ' || recruiter_last AS recruiter_full_name,
       CASE WHEN verified_parent = 'Verified' THEN 'Parent Referral'
            WHEN contains(lower(recruiter_first), 'quick') THEN 'Field Team Quick App'
            WHEN recruiter_full_name IN ('Odalie Vantreck', 'Odalie Vantrek', 'Brannoch Yelverby',
                                         'Zéphira Oskandar') THEN 'Field Team Full App'
            ELSE coalesce(channel, 'Organic / No Tracking') END AS utm_source_bucketing
FROM applications
LEFT JOIN applicants USING (applicant_id)
LEFT JOIN (FROM staff_sheets WHERE sheet = 'referral') ON record_key = application_name
LEFT JOIN contact_channels ON contact_id = parent_id
