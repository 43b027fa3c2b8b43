-- uses: latest_scores
SELECT
    cutoff::INT AS cutoff,
    count(*) FILTER (score >= cutoff) AS n_approved,
    avg((score >= cutoff)::INT) AS approval_rate,
    avg(is_fpd) FILTER (score >= cutoff AND is_fpd IN (0, 1)) AS approved_default_rate,
    avg((score < cutoff)::INT) FILTER (is_fpd = 1) AS true_positive_rate,
    avg((score < cutoff)::INT) FILTER (is_fpd = 0) AS false_positive_rate
FROM range(0, 1001, 10) AS cutoffs(cutoff)
LEFT JOIN latest_scores ON true
GROUP BY cutoffs.cutoff
