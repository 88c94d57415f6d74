-- uses: applicant_homes home_tracts
SELECT applicant_id, latitude, longitude, boro_int, census_tract_int, distance
FROM applicant_homes LEFT JOIN home_tracts USING (latitude, longitude)
