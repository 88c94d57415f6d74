-- uses: filled_homes
SELECT a.*, latitude, longitude
FROM applicants a JOIN filled_homes h
  ON h.home_lat IS NOT DISTINCT FROM a.home_lat AND h.home_lon IS NOT DISTINCT FROM a.home_lon
