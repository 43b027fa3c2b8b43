-- uses: scores_of_applications, stored_releases
WITH ranked AS (
    SELECT
        input_id,
        is_fpd,
        age,
        (rank() OVER among_all + count(*) OVER among_all
            - rank() OVER in_class - count(*) OVER in_class) / 2 AS others_below,
        count(*) OVER (PARTITION BY age) - count(*) OVER (PARTITION BY age, is_fpd) AS n_others
    FROM scores_of_applications
    WHERE is_fpd IN (0, 1)
    WINDOW
        among_all AS (PARTITION BY age ORDER BY score),
        in_class AS (PARTITION BY age, is_fpd ORDER BY score)
), placements AS (
    SELECT
        is_fpd,
        max(abs(is_fpd - others_below / nullif(n_others, 0))) FILTER (age = 0) AS latest,
        max(abs(is_fpd - others_below / nullif(n_others, 0))) FILTER (age = 1) AS previous
    FROM ranked
    GROUP BY input_id, is_fpd
), figures AS (
    SELECT
        (SELECT release_code FROM stored_releases WHERE age = 0) AS latest_code,
        (SELECT release_code FROM stored_releases WHERE age = 1) AS previous_code,
        count(*) AS n_labelled,
        count(*) FILTER (is_fpd = 1) AS n_defaults,
        avg(latest) AS latest_auc,
        avg(previous) AS previous_auc,
        sqrt(
            var_samp(latest - previous) FILTER (is_fpd = 1) / sum(is_fpd)
            + var_samp(latest - previous) FILTER (is_fpd = 0) / sum(1 - is_fpd)
        ) AS gain_se
    FROM placements
)
SELECT *, if(latest_auc - previous_auc > 1.96 * gain_se, latest_code, previous_code) AS live_code
FROM figures
