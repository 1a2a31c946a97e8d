-- uses: file_headers
SELECT file_path, len(lacking) = 0 AS usable, len(lacking)::INT AS n_missing,
       coalesce(array_to_string(lacking, '|'), '') AS missing
FROM file_headers
