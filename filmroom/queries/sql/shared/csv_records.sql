csv_lines AS (
    SELECT kind, file_name, line_no, regexp_replace(regexp_replace(line_text, '\r$', ''), '^\x{FEFF}', '') AS line
    FROM manifest_lines
),
csv_cells AS (
    SELECT kind, file_name, line_no,
           if(regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+'),
              [if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
               FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1)],
              NULL) AS cells
    FROM csv_lines WHERE line <> ''
),
csv_headed AS (
    SELECT *, first_value(cells) OVER file AS headings, row_number() OVER file AS place
    FROM csv_cells WINDOW file AS (PARTITION BY kind, file_name ORDER BY line_no)
),
csv_records AS (
    SELECT *, row_number() OVER (PARTITION BY kind, file_name ORDER BY line_no) - 1 AS row_idx
    FROM csv_headed WHERE place > 1 AND len(cells) <= len(headings)
)
