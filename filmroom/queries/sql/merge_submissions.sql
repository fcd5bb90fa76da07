WITH {positions},
wanted AS (
    SELECT id_list, row_idx, row_no, id, unnest(range(9)) AS k, unnest({condition_names}) AS score_set
    FROM placed_ids WHERE id_list = 'solution'
),
offered AS (
    SELECT row_no, id, k, own.scores[1] AS single, shared.scores[k + 1] AS fallback
    FROM wanted LEFT JOIN placed_scores AS own USING (id_list, row_idx, score_set)
    LEFT JOIN (SELECT * FROM placed_scores WHERE score_set = 'all') AS shared USING (id_list, row_idx)
),
merged AS (
    SELECT row_no, id, (count(*) FILTER (isfinite(single)))::INTEGER AS n_single,
           list(if(isfinite(single), single, fallback) ORDER BY k) AS scores
    FROM offered GROUP BY row_no, id
)
SELECT row_no, id, n_single, {condition_columns} FROM merged
