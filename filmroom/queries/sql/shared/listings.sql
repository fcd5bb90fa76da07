resolved_paths AS (
    SELECT 'labels' AS origin, row_no,
           '/archive/train/' || if(regexp_matches(path, 'solution|train'), ltrim(path, 'train'), path) AS resolved
    FROM label_manifest
    UNION ALL
    SELECT 'ids', row_no,
           '/archive/' || if(regexp_matches(path, 'solution|train'), ltrim(path, 'solution'), path)
    FROM id_manifest
),
listings AS (
    SELECT *, regexp_replace(resolved, '/+', '/', 'g') AS archive_path FROM resolved_paths
)
