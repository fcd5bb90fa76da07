WITH {epoch_sums}
SELECT run_id, epoch, phase, n, skipped, ceil(n / 128)::BIGINT AS batches, losses / n AS loss,
       hits / cells AS acc, losses / batches AS logged_loss, hits / batches AS logged_acc
FROM epoch_sums
