WITH counted AS (
    SELECT id_list, score_set, count(*) AS n_scores,
           (SELECT count(*) FROM id_manifest WHERE id_manifest.id_list = saved_scores.id_list) AS n_ids,
           count(*) FILTER (len(scores) <> if(score_set = 'all', 9, 1)) AS n_wrong_width,
           count(*) FILTER (len([v FOR v IN scores IF isfinite(v)]) < len(scores)) AS n_not_finite
    FROM saved_scores GROUP BY id_list, score_set
)
SELECT *, CASE WHEN n_scores > n_ids THEN 'surplus' WHEN n_wrong_width > 0 THEN 'wrong_width'
               WHEN n_not_finite > 0 THEN 'not_finite' WHEN n_scores < n_ids THEN 'short' ELSE 'ok' END AS verdict
FROM counted
