WITH {positions}
SELECT row_idx AS record_idx, id, {condition_columns}
FROM placed_scores JOIN placed_ids USING (id_list, row_idx) WHERE id_list = 'solution' AND score_set = 'all'
