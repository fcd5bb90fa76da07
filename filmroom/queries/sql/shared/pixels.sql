{images},
bytes AS (
    SELECT path, height, width, channels, unnest(range(length(digits) // 2)) AS i,
           unnest(regexp_extract_all(digits, '..')) AS pair
    FROM images WHERE usable
),
pixels AS (
    SELECT path, height, width, channels, i // (channels * width) AS r, i // channels % width AS x,
           i % channels AS stored_channel, pair, ('0x' || pair)::INTEGER AS v
    FROM bytes
)
