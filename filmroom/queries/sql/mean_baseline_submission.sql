WITH {label_cells},
means AS (
    SELECT k, avg(y) AS mean_label FROM conditions LEFT JOIN labelled USING (k) GROUP BY k
),
scored AS (
    SELECT row_no, id, (SELECT list(mean_label ORDER BY k) FROM means) AS scores
    FROM id_manifest WHERE id_list = 'solution'
)
SELECT row_no, id, {condition_columns} FROM scored
