WITH {errors},
batch_losses AS (
    SELECT run_id, epoch, phase, batch_no, count(DISTINCT sample_no) AS n, avg(e * e) AS loss
    FROM errors GROUP BY ALL
)
SELECT run_id, epoch, phase, count(*) AS batches, sum(n)::BIGINT AS n, avg(loss) AS loss
FROM batch_losses GROUP BY ALL
