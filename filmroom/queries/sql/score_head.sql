WITH {head_scores}
SELECT path, {condition_columns} FROM (SELECT DISTINCT path FROM image_features) LEFT JOIN head_scores USING (path)
