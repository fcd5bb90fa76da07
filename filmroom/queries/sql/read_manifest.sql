WITH {csv_records},
picked AS (
    SELECT *, ['No Finding', 'Enlarged Cardiomediastinum', 'Cardiomegaly', 'Lung Opacity', 'Pneumonia',
               'Pleural Effusion', 'Pleural Other', 'Fracture', 'Support Devices'] AS titles,
           [cells[list_position(headings, title)] FOR title IN titles] AS texts,
           [if(regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
               try_cast(trim(cell) AS DOUBLE), NULL) FOR cell IN texts] AS y
    FROM csv_records WHERE kind = 'labels'
)
SELECT file_name, line_no, row_idx, nullif(cells[list_position(headings, 'Path')], '') AS path,
       y[1] AS no_finding, y[2] AS enlarged_cardiomediastinum, y[3] AS cardiomegaly, y[4] AS lung_opacity,
       y[5] AS pneumonia, y[6] AS pleural_effusion, y[7] AS pleural_other, y[8] AS fracture,
       y[9] AS support_devices
FROM picked WHERE list_contains(headings, 'Path') AND list_has_all(headings, titles)
