-- uses: scorecard_outcomes
WITH classes AS (
    SELECT class::TEXT AS label, count(*) FILTER (yield = class AND predicted = class) AS hits,
           count(*) FILTER (yield = class) AS support,
           hits / greatest(count(*) FILTER (predicted = class), 1) AS "precision",
           hits / greatest(support, 1) AS recall,
           if(hits = 0, 0, 2 / (1 / "precision" + 1 / recall)) AS f1
    FROM range(2) AS both_classes(class) LEFT JOIN scorecard_outcomes ON true GROUP BY class),
shares AS (SELECT *, support / greatest(sum(support) OVER (), 1) AS share FROM classes)
SELECT label, "precision", recall, f1, support FROM classes
UNION ALL
SELECT 'accuracy', sum(recall * share), sum(recall * share), sum(recall * share), sum(support)::BIGINT
FROM shares
UNION ALL
SELECT 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', sum("precision" * share), sum(recall * share), sum(f1 * share), sum(support)::BIGINT
FROM shares
