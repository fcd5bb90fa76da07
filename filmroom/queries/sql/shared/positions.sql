placed_scores AS (
    SELECT *, row_number() OVER (PARTITION BY id_list, score_set ORDER BY batch_no, slot) - 1 AS row_idx
    FROM saved_scores
),
placed_ids AS (
    SELECT *, row_number() OVER (PARTITION BY id_list ORDER BY row_no) - 1 AS row_idx FROM id_manifest
)
