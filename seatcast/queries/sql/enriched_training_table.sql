-- uses: training_table home_tracts site_commute_times
SELECT c.*,
       if(accepted_school IN (SELECT site_name FROM sites WHERE pooled), 'Pooled MS', accepted_school)
           AS school,
       grade AS scholar_grade, latitude, longitude, h.boro_int, h.census_tract_int,
       if(r.commute_time <= 120, r.commute_time, 30) AS commute_time
FROM training_table c
JOIN home_tracts h ON latitude = students_home__latitude__s AND longitude = students_home__longitude__s
LEFT JOIN site_commute_times r
  ON r.boro_int = h.boro_int AND r.census_tract_int = h.census_tract_int AND r.site_name = accepted_school
