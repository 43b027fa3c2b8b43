-- The min-max formula of isotonic regression, over the mean rates of all ranges of points.
-- uses: latest_scores
WITH points AS (
    SELECT
        floor(score)::INT AS score_point,
        count(*) AS n_rows,
        count(*) FILTER (is_fpd = 1) AS n_defaults
    FROM latest_scores
    WHERE is_fpd IN (0, 1)
    GROUP BY ALL
), ranges AS (
    SELECT
        low.score_point AS start,
        high.score_point,
        sum(high.n_defaults) OVER so_far / sum(high.n_rows) OVER so_far AS rate
    FROM points AS low JOIN points AS high ON low.score_point <= high.score_point
    WINDOW so_far AS (PARTITION BY low.score_point ORDER BY high.score_point)
), highest AS (
    SELECT score_point, max(rate) OVER (PARTITION BY start ORDER BY score_point DESC) AS rate
    FROM ranges
)
SELECT score_point, n_rows, n_defaults, min(rate) AS calibrated_rate
FROM points JOIN highest USING (score_point)
GROUP BY ALL
