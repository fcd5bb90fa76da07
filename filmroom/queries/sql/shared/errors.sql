logged AS (
    SELECT DISTINCT run_id, epoch, phase, batch_no, sample_no, preds, targets,
           coalesce(len(preds) > 0 AND len(preds) = len(targets)
                    AND len([v FOR v IN preds || targets IF isfinite(v)]) = 2 * len(preds), false) AS usable
    FROM epoch_scores
),
errors AS (
    SELECT run_id, epoch, phase, batch_no, sample_no, unnest(range(len(preds)))::INTEGER AS output_idx,
           unnest(preds)::DOUBLE - unnest(targets)::DOUBLE AS e
    FROM logged WHERE usable
)
