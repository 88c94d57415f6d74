-- uses: routed_offers
SELECT accepted_school, count(*) AS n_rows, count(*) FILTER (NOT has_route) AS n_no_match,
       count(*) FILTER (has_route AND listed_commute IS NULL) AS n_unreadable,
       count(*) FILTER (listed_commute > 120) AS n_over_limit,
       count(*) FILTER (listed_commute <= 120) AS n_measured,
       count(*) FILTER (students_home__latitude__s IS NULL OR students_home__longitude__s IS NULL)
           AS n_default_point,
       avg(commute_time) FILTER (listed_commute <= 120) AS mean_measured
FROM routed_offers GROUP BY accepted_school
