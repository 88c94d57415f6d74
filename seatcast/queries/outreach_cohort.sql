-- An example of a stored cohort query, in Spark SQL: the families who held an accepted offer on
-- the as-of date, what was known of their interest by then, whether the child came, and how many
-- offers their school has open this season. One row per applicant.
WITH held AS (
    SELECT applicants.applicant_id, applications.application_name, applications.parent_id,
           applications.grade, offers.site_id, offers.offer_date, applicants.uniform_ordered_date
    FROM applicants
    JOIN offers ON offers.offer_id = applicants.best_offer_id
    JOIN applications
      ON applications.application_id = offers.application_id
     AND applications.applicant_id = applicants.applicant_id
    WHERE applicants.offer_status = 'Accepted' AND NOT applicants.archived
      AND applications.status = 'Submitted' AND NOT applications.archived
      AND offers.offer_date <= :as_of
),
visits AS (
    SELECT substring(contact_ref, instr(contact_ref, ':') + 1, 50) AS parent_id, count(*) AS n
    FROM event_log
    WHERE status = 'checkin_yes' AND CAST(checked_in AS DATE) <= :as_of
    GROUP BY 1
),
referred AS (
    SELECT DISTINCT record_key
    FROM staff_sheets
    WHERE sheet = 'referral' AND verified_parent = 'Verified'
),
regulars AS (
    SELECT enrollee_id
    FROM daily_status
    WHERE status_date >= DATE '2023-08-14' AND in_session
      AND (attendance_status IN ('P', 'T') OR excused)
    GROUP BY enrollee_id
    HAVING count(*) >= 5
    INTERSECT
    SELECT DISTINCT enrollee_id
    FROM enrollee_info
    WHERE preregistered = 'No' AND exit_reason_id IS DISTINCT FROM 78
),
-- Joining an aggregate on its key's hash as well lets Spark split a hot key over many tasks.
came AS (
    SELECT DISTINCT applicant_id
    FROM contacts
    JOIN regulars
      ON regulars.enrollee_id = contacts.enrollee_id
     AND hash(regulars.enrollee_id) = hash(contacts.enrollee_id)
),
demand AS (
    SELECT 'Org ' || site_short_name AS site_name, count(*) AS n
    FROM current_offers
    WHERE has_current_offer
    GROUP BY 1
),
schools AS (
    SELECT site_id, site_name, demand.n AS open_offers
    FROM sites LEFT JOIN demand USING (site_name)
)
SELECT :as_of AS as_of,
       held.applicant_id,
       schools.site_name AS school,
       held.grade,
       held.offer_date,
       coalesce(held.uniform_ordered_date <= :as_of, false) AS uniform_ordered,
       referred.record_key IS NOT NULL AS referred,
       coalesce(visits.n, 0) AS checkins_so_far,
       came.applicant_id IS NOT NULL AS attended,
       coalesce(schools.open_offers, 0) AS school_open_offers
FROM held
LEFT JOIN came ON came.applicant_id = held.applicant_id
LEFT JOIN visits
  ON visits.parent_id = held.parent_id AND hash(visits.parent_id) = hash(held.parent_id)
LEFT JOIN referred
  ON referred.record_key = held.application_name
 AND hash(referred.record_key) = hash(held.application_name)
LEFT JOIN schools ON schools.site_id = held.site_id;
