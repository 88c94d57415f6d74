-- uses: scorecard_outcomes
SELECT unnest([segment, 'all']) AS segment, yield, score, predicted FROM scorecard_outcomes
