SELECT row_no,
       if(row_number() OVER (ORDER BY md5('42:' || row_no), row_no) <= count(*) OVER () * 9 // 10, 'train', 'val')
           AS split
FROM label_manifest
