WITH {csv_records},
picked AS (
    SELECT *, cells[list_position(headings, 'Id')] AS id_text FROM csv_records
    WHERE kind = 'ids' AND list_has_all(headings, ['Id', 'Path'])
)
SELECT file_name, line_no, row_idx,
       if(regexp_full_match(id_text, ' *[+-]?[0-9]+ *'), try_cast(trim(id_text) AS BIGINT), NULL) AS id,
       nullif(cells[list_position(headings, 'Path')], '') AS path
FROM picked
