SELECT DISTINCT contact_id, CASE
    WHEN m = 'recruiter' OR s = 'scholar_recruitment' AND m IN ('print', 'adpartnereblasts', 'MommyPoppins')
        THEN 'Field Team Full App'
    WHEN s = 'scholar_recruitment'
            AND m IN ('in_person_tours', 'in_person_tour', 'open_house', 'virtual_info_sessions')
        OR s = 'schoar_recruitment' OR s = 'scholar-recruitment' AND m = 'eztext'
        OR s = 'school_tours' AND m = 'tour_brochure' THEN 'Field Team Event Link'
    WHEN s IN ('braze', 'emma') OR m = 'email' OR contains(c, 'sms') OR c = 'email' THEN 'Email/SMS'
    WHEN s = 'bing' AND m = 'cpc' THEN 'Bing Branded Search'
    WHEN s = 'FM_FB_IG' THEN 'Paid Meta'
    WHEN s = 'niche' THEN 'Niche'
    WHEN s = 'GreatSchools' THEN 'Great Schools'
    WHEN s = 'offline' THEN 'Offline'
    WHEN m IN ('social', 'organic-social') THEN 'Organic Social'
    WHEN s = 'parent_referral_program' OR s = 'Bitly' AND m = 'Referral' THEN 'Parent Referral'
    WHEN s = 'tatari_streaming' THEN 'Tatari'
    WHEN s = 'thesis' THEN 'Thesis'
    WHEN s = 'FM_TIKTOK' THEN 'TikTok'
    WHEN s IN ('faq-page', 'app-dashboard') THEN 'Website'
    WHEN s = 'google' AND m = 'cpc' THEN CASE
        WHEN c = 'Brand' OR contains(c, '|Brand|') THEN 'Google Branded Search'
        WHEN contains(c, '|NB|') THEN 'Google Non Brand Search'
        WHEN contains(c, '|PerformanceMax|') THEN 'Google Performance Max'
        WHEN contains(c, '|Discovery|') THEN 'Google Discovery'
        WHEN contains(c, '|Video|') THEN 'Google Video - YouTube'
        ELSE 'Google Non Brand Search' END
    ELSE 'Organic / No Tracking' END AS channel
FROM (SELECT contact_id, utm_source AS s, utm_medium AS m, utm_campaign AS c FROM contacts)
