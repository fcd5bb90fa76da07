WITH {pixels}
SELECT path, height, width, channels, list((v / 2)::FLOAT ORDER BY stored_channel DESC, r, x) AS pixels
FROM pixels GROUP BY ALL
