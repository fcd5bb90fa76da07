conditions AS (
    SELECT unnest(range(9))::INTEGER AS k, unnest({condition_names}) AS condition_name
),
raw_cells AS (
    SELECT row_no, patient_id, path, unnest(range(9))::INTEGER AS k,
           unnest([no_finding, enlarged_cardiomediastinum, cardiomegaly, lung_opacity, pneumonia,
                   pleural_effusion, pleural_other, fracture, support_devices]) AS raw
    FROM label_manifest
),
label_cells AS (
    SELECT row_no, patient_id, path, k, condition_name, if(isnan(raw), NULL, raw) AS y
    FROM raw_cells JOIN conditions USING (k)
),
labelled AS (
    SELECT * FROM label_cells WHERE path IS NOT NULL AND y IS NOT NULL
)
