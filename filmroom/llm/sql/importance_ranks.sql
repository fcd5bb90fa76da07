-- Each document's importance and its rank among those drawn. CRC-32 is taken bit by bit; 3988292384 is its polynomial.
WITH texts AS (
    SELECT row_number() OVER () AS text_no, doc_id, is_target, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, false AS is_target, text FROM documents UNION ALL SELECT NULL, true, text FROM benchmark)),
placed AS (SELECT text_no, doc_id, is_target, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT doc_id, is_target, word, word || ' ' || lead(word) OVER line AS pair, lead(word, 2) OVER line AS third
    FROM placed WINDOW line AS (PARTITION BY text_no ORDER BY place)),
features AS (
    FROM (SELECT doc_id, is_target, unnest([word, pair, pair || ' ' || third]) AS run FROM runs) WHERE run IS NOT NULL),
spelled AS (SELECT run, encode(run)::BIT AS bits FROM features GROUP BY run),
buckets AS (
    SELECT run, xor(4294967295, list_reduce(
               [4294967295] || [get_bit(bits, xor(i, 7)::INT) FOR i IN range(bit_length(bits))],
               lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384))) % 10000 AS bucket
    FROM spelled),
hashed AS MATERIALIZED (SELECT doc_id, is_target, bucket FROM features JOIN buckets USING (run)),
counts AS (SELECT bucket, sum((NOT is_target)::DOUBLE) AS s, sum(is_target::DOUBLE) AS t FROM hashed GROUP BY bucket),
gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts),
weights AS (
    SELECT doc_id, count(*) AS n_features, sum(gain::BIGINT)::BIGINT AS weight
    FROM hashed JOIN gains USING (bucket) WHERE NOT is_target GROUP BY doc_id),
noise AS (
    SELECT doc_id, len(words) >= 20 AS eligible,
           floor(-1000 * ln(-ln((('0x' || sha256('42:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296)))::BIGINT AS luck
    FROM texts WHERE NOT is_target),
scores AS (
    SELECT doc_id, eligible, coalesce(n_features, 0) AS n_features, coalesce(weight, 0) AS weight,
           coalesce(weight, 0) + luck AS score
    FROM noise LEFT JOIN weights USING (doc_id)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY eligible ORDER BY score DESC, doc_id) AS place,
           5 * count(*) OVER (PARTITION BY eligible) // 100 AS drawn
    FROM scores)
SELECT doc_id, n_features, weight, score, if(eligible AND place <= drawn, place, NULL) AS rank FROM ranked
