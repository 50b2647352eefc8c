-- The file id and the stamp in the source_file of each row of a relation called named.
SELECT *,
       regexp_extract(source_file, '([a-z0-9]+)_\d{4}-\d\d-\d\dT\d\d-\d\d-\d\d\.json', 1)
           AS file_id,
       try_strptime(regexp_extract(source_file, '_(\d{4}-\d\d-\d\dT\d\d-\d\d-\d\d)\.json', 1),
                    '%Y-%m-%dT%H-%M-%S') AS stamp
FROM named
