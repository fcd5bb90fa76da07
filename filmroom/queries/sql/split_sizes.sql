WITH {label_cells},
totals AS (
    SELECT 'all' AS dataset, count(*) AS m FROM label_manifest
    UNION ALL
    SELECT condition_name, count(y) FROM conditions LEFT JOIN labelled USING (condition_name) GROUP BY ALL
),
splits AS (
    SELECT dataset, unnest(['train', 'val']) AS split, unnest([9 * m // 10, m - 9 * m // 10]) AS n FROM totals
)
SELECT dataset, split, n, ceil(n / 128)::BIGINT AS batches,
       if(n = 0, 0, n - 128 * (batches - 1))::INTEGER AS last_batch
FROM splits
