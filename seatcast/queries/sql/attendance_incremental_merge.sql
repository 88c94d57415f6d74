-- uses: active_marks
SELECT enrollee_id, count(*) AS days_active, min(status_date) AS first_date, max(status_date) AS last_date
FROM active_marks WHERE enrollee_id IS NOT NULL GROUP BY enrollee_id
