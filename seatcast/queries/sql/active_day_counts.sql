-- uses: active_marks
SELECT enrollee_id, count(*) AS days_active FROM active_marks GROUP BY enrollee_id
