WITH {pixels}
SELECT path, height, width, channels,
       unhex(string_agg(pair, '' ORDER BY r, x DESC, stored_channel)) AS pixel_bytes
FROM pixels GROUP BY ALL
