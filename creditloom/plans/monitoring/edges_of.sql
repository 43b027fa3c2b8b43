-- The nine decile edges of each numeric feature.
-- uses: values_of_$rows
SELECT feature, [ordered[ceil(k * len(ordered) / 10)::BIGINT] FOR k IN range(1, 10)] AS edges
FROM (
    SELECT feature, list(number ORDER BY number) AS ordered
    FROM values_of_$rows
    WHERE number IS NOT NULL
    GROUP BY feature
)
