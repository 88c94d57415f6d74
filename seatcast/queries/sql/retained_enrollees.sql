-- uses: active_day_counts
SELECT * FROM active_day_counts
WHERE days_active >= 5 AND enrollee_id IN (
    SELECT enrollee_id FROM enrollee_info
    WHERE preregistered = 'No' AND exit_reason_id IS DISTINCT FROM 78)
