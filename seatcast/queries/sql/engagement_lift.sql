-- uses: training_table
SELECT flag, count(*) FILTER (taken = 1) AS n_with, count(*) FILTER (taken = 0) AS n_without,
       avg(yield) FILTER (taken = 1) AS rate_with, avg(yield) FILTER (taken = 0) AS rate_without,
       rate_with / nullif(rate_without, 0) AS lift
FROM (UNPIVOT training_table
      ON uniform_ordered, orientation_rsvp, orientation_checkin, virtual_event_attended,
         in_person_event_attended, new_family_day, community_support_day
      INTO NAME flag VALUE taken)
GROUP BY flag
