-- uses: enriched_training_table
SELECT feature, level, (row_number() OVER (PARTITION BY feature ORDER BY level) - 1)::INT AS code,
       count(*) AS n_rows
FROM (UNPIVOT (SELECT scholar_grade, school, utm_source_bucketing FROM enriched_training_table)
      ON COLUMNS(*) INTO NAME feature VALUE level)
GROUP BY feature, level
