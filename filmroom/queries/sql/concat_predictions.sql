WITH {positions}
SELECT id_list, score_set, row_idx, batch_no, slot, scores FROM placed_scores
