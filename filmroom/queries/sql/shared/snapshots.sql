tensors AS (
    SELECT *, if(condition_k IS NULL, 9, 1) AS outputs, tensor_name IN ('fc.weight', 'fc.bias') AS known,
           coalesce(if(tensor_name = 'fc.weight', shape = [outputs, 32] AND len(weights) = 32 * outputs,
                       shape = [outputs] AND len(weights) = outputs), false) AS shaped,
           len([v FOR v IN weights IF isfinite(v)]) = len(weights) AS all_finite
    FROM epoch_params JOIN training_runs USING (run_id)
),
audited AS (
    SELECT run_id, epoch, condition_k,
           (2 - count(*) FILTER (known))::INTEGER AS n_missing,
           (count(*) FILTER (NOT known))::INTEGER AS n_unexpected,
           (count(*) FILTER (known AND NOT shaped))::INTEGER AS n_misshapen,
           (count(*) FILTER (known AND shaped AND NOT all_finite))::INTEGER AS n_not_finite,
           first(weights) FILTER (tensor_name = 'fc.weight') AS weight,
           first(weights) FILTER (tensor_name = 'fc.bias') AS bias
    FROM tensors GROUP BY run_id, epoch, condition_k
),
snapshots AS (
    SELECT *, n_missing + n_unexpected + n_misshapen + n_not_finite = 0 AS sound FROM audited
)
