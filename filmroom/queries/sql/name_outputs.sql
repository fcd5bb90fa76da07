WITH widened AS (
    SELECT id_list, score_set, batch_no, slot,
           CASE WHEN score_set = 'all' AND len(scores) = 9 THEN scores
                WHEN list_contains({condition_names}, score_set) AND len(scores) = 1
                THEN [if(name = score_set, scores[1], NULL) FOR name IN {condition_names}] END AS scores
    FROM saved_scores
)
SELECT id_list, score_set, batch_no, slot, scores IS NOT NULL AS fits, {condition_columns} FROM widened
