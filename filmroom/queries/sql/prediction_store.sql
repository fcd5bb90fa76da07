WITH {positions}
SELECT id_list, score_set, row_idx, len(scores)::INTEGER AS width, scores FROM placed_scores
