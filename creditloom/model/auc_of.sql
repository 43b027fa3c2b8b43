-- Exact ROC AUC per part of rows with (part, score, is_fpd), from the sum of mid-ranks.
-- uses: $rows
SELECT
    part,
    (sum(mid_rank * (1 - is_fpd)) - sum(1 - is_fpd) * (sum(1 - is_fpd) + 1) / 2)
        / nullif(sum(is_fpd) * sum(1 - is_fpd), 0) AS roc_auc
FROM (
    SELECT part, is_fpd, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM $rows
    WHERE is_fpd IN (0, 1) AND score IS NOT NULL
    WINDOW by_score AS (PARTITION BY part ORDER BY score)
)
GROUP BY part
