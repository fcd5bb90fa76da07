hex_images AS MATERIALIZED (
    SELECT path, height, width, channels, pixel_bytes, hex(pixel_bytes) AS digits FROM xray_images
),
images AS (
    SELECT *, coalesce(height > 0 AND width > 0 AND channels IN (1, 3)
                       AND length(digits) = 2::HUGEINT * height * width * channels, false) AS usable
    FROM hex_images
)
