WITH {label_cells}
SELECT row_no, path, list(coalesce(y, 0) ORDER BY k) AS y FROM label_cells GROUP BY row_no, path
