vectors AS (
    SELECT DISTINCT path, features::DOUBLE[] AS x FROM image_features
    WHERE len(features) = 32 AND len([v FOR v IN features IF isfinite(v)]) = 32
)
