WITH {positions},
paired AS (
    SELECT row_no, id, scores FROM placed_scores LEFT JOIN placed_ids USING (id_list, row_idx)
    WHERE id_list = 'test' AND score_set = 'support_devices'
)
SELECT row_no, id, if(isfinite(scores[1]), scores[1]::DOUBLE, NULL) AS support_devices
FROM paired WHERE NOT EXISTS (SELECT 1 FROM paired WHERE row_no IS NULL)
