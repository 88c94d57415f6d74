-- uses: training_table
SELECT grade, count(*) AS n_rows FROM training_table
WHERE NOT regexp_full_match(grade, 'K|[0-9]{1,2}|PK|Not In School') GROUP BY grade
