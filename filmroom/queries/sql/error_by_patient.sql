WITH {head_scores}, {label_cells}
SELECT patient_id, count(DISTINCT row_no) AS samples, count(*) AS cells, avg((scores[k + 1] - y) ** 2) AS mse,
       count(*) FILTER (abs(scores[k + 1] - y) < 0.02::DOUBLE) AS hits
FROM labelled JOIN head_scores USING (path) WHERE patient_id IS NOT NULL GROUP BY patient_id
