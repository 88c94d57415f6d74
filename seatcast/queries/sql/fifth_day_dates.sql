-- uses: active_marks
SELECT enrollee_id, min(status_date) AS first_date, list_sort(list(status_date))[5] AS fifth_date,
       list_sort(list(loaded_at))[5] AS known_at, count(*) AS days_active
FROM active_marks WHERE enrollee_id IS NOT NULL GROUP BY enrollee_id HAVING count(*) >= 5
