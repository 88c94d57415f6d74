WITH parsed AS (
    SELECT boro_int, census_tract_int, site_name,
           [TRY_CAST(regexp_extract(text,
                '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1) AS DOUBLE)
            FOR text IN [time_walking_min, time_transit_min, time_driving_min]] AS minutes
    FROM commutes JOIN sites USING (site_code))
SELECT boro_int, census_tract_int, site_name, minutes[1] AS walking_min, minutes[2] AS transit_min,
       minutes[3] AS driving_min, least(minutes[1], minutes[2]) AS commute_time
FROM parsed
