-- uses: training_table home_tracts site_commute_times
WITH complete AS (
    SELECT c.*, if(grade = 'K', '0', grade)::INT AS scholar_grade,
           if(r.commute_time > 120, 30, r.commute_time) AS minutes,
           if(minutes = 0, '-inf'::DOUBLE, ln(minutes)) AS log_commute
    FROM training_table c
    JOIN home_tracts h ON latitude = students_home__latitude__s AND longitude = students_home__longitude__s
    JOIN site_commute_times r
      ON r.boro_int = h.boro_int AND r.census_tract_int = h.census_tract_int AND r.site_name = accepted_school
    WHERE regexp_full_match(grade, 'K|[0-9]{1,2}') AND r.commute_time >= 0
      AND id <> '' AND accepted_school <> '')
SELECT id, 1 AS intercept, yield, uniform_ordered, accepted_first_rank, had_enrolled_sib, ell_status,
       homeless_status, (scholar_grade <= 4)::INT AS es_school, (scholar_grade = 5)::INT AS ms_school,
       orientation_rsvp, virtual_event_attended, in_person_event_attended, scholar_grade,
       minutes AS commute_time, log_commute, pow(log_commute, 2) AS log_commute_square,
       pow(log_commute, 3) AS log_commute_third, accepted_school AS school, utm_source_bucketing
FROM complete
