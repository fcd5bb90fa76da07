WITH {listings}
SELECT origin, row_no, resolved, archive_path FROM listings
