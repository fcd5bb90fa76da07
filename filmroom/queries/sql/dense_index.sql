WITH {label_cells}
SELECT k, row_no, row_number() OVER (PARTITION BY k ORDER BY row_no) - 1 AS row_idx FROM labelled
