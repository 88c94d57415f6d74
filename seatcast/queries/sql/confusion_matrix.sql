-- uses: scorecard_outcomes
SELECT actual, cells.predicted, count(applicant_id) AS n_rows
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(actual, predicted)
LEFT JOIN scorecard_outcomes o ON yield = actual AND o.predicted = cells.predicted
GROUP BY ALL
