WITH {snapshots}, {vectors},
winners AS (
    SELECT condition_k AS k, weight::DOUBLE[] AS weight, bias[1]::DOUBLE AS bias
    FROM snapshots JOIN run_history USING (run_id, epoch)
    WHERE sound AND phase = 'val' AND isfinite(acc) AND acc > 0
    QUALIFY row_number() OVER (PARTITION BY condition_k ORDER BY acc DESC, run_id, epoch) = 1
),
wanted AS (
    SELECT row_no, id, path, unnest(range(9)) AS k FROM id_manifest WHERE id_list = 'test'
),
scored AS (
    SELECT row_no, id, list(bias + list_dot_product(weight, x) ORDER BY k) AS scores
    FROM wanted LEFT JOIN vectors USING (path) LEFT JOIN winners USING (k) GROUP BY row_no, id
)
SELECT row_no, id, {condition_columns} FROM scored
