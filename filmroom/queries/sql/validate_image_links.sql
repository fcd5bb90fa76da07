WITH {listings}, {images}
SELECT coalesce(origin, 'images') AS origin, row_no, coalesce(listings.archive_path, path) AS archive_path,
       CASE WHEN row_no IS NULL THEN 'unlisted' WHEN listings.archive_path IS NULL THEN 'no_path'
            WHEN path IS NULL THEN 'absent' ELSE 'unusable' END AS problem
FROM listings FULL JOIN images ON path = listings.archive_path
WHERE row_no IS NULL OR usable IS NOT TRUE
