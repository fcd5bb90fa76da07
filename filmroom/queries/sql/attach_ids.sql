WITH {positions}
SELECT id_list, score_set, row_idx, row_no, id, row_no IS NULL AS surplus, scores
FROM placed_scores LEFT JOIN placed_ids USING (id_list, row_idx)
