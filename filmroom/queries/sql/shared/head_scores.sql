{vectors},
head AS (
    SELECT (first(weights) FILTER (tensor_name = 'fc.weight'))::DOUBLE[] AS weight,
           (first(weights) FILTER (tensor_name = 'fc.bias'))::DOUBLE[] AS bias
    FROM model_params WHERE model_id = 'feature_all'
),
head_scores AS (
    SELECT path, [bias[k + 1] + list_dot_product(weight[32 * k + 1:32 * k + 32], x) FOR k IN range(9)] AS scores
    FROM vectors, head
)
