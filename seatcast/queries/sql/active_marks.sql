SELECT * FROM daily_status
WHERE status_date >= DATE '2023-08-14' AND in_session AND (attendance_status IN ('P', 'T') OR excused)
