WITH {pixels},
greys AS (
    SELECT path, height, width, r, x,
           (sum(v * if(channels = 1, 1000, [114, 587, 299][stored_channel + 1]))::INTEGER + 500) // 1000 AS grey
    FROM pixels GROUP BY ALL
)
SELECT path, height, width, 3 AS channels,
       unhex(string_agg(repeat(printf('%02x', grey), 3), '' ORDER BY r, x)) AS pixel_bytes
FROM greys GROUP BY path, height, width
