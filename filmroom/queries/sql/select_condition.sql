SELECT row_no, path, pneumonia AS y FROM label_manifest WHERE path IS NOT NULL AND NOT isnan(pneumonia)
