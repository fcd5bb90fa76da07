WITH {label_cells}
SELECT row_no, k, condition_name, path, y FROM label_cells
