WITH {listings}, {images}
SELECT row_no, archive_path,
       CASE WHEN archive_path IS NULL THEN 'no_path' WHEN path IS NULL THEN 'absent'
            WHEN usable THEN 'ok' ELSE 'unusable' END AS status,
       if(usable, height, NULL) AS height, if(usable, width, NULL) AS width,
       if(usable, channels, NULL) AS channels, if(usable, pixel_bytes, NULL) AS pixel_bytes
FROM listings LEFT JOIN images ON path = archive_path WHERE origin = 'labels'
