-- Every pair of home coordinates in either season, with the point that stands for it.
SELECT home_lat, home_lon,
       if(NOT isnan(home_lat), home_lat, 40.776676) AS latitude,
       if(NOT isnan(home_lon), home_lon, -73.971321) AS longitude
FROM (SELECT home_lat, home_lon FROM applicants UNION SELECT home_lat, home_lon FROM current_offers)
