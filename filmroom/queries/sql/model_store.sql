WITH {snapshots},
latest AS (
    SELECT run_id, max(epoch) AS epoch FROM snapshots WHERE sound GROUP BY run_id
)
SELECT run_id, tensor_name, epoch, shape, weights FROM epoch_params JOIN latest USING (run_id, epoch)
