-- uses: filled_homes
SELECT latitude, longitude, best.boro_int, best.census_tract_int, sqrt(best.squared) AS distance
FROM (SELECT latitude, longitude,
             min({'squared': (latitude - lat) * (latitude - lat) + (longitude - lon) * (longitude - lon),
                  'boro_int': boro_int, 'census_tract_int': census_tract_int}) AS best
      FROM filled_homes, tracts GROUP BY latitude, longitude)
