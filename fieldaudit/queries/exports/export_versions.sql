-- uses: export_catalog
WITH paired AS (
    SELECT survey_name, survey_version,
           last(file_path ORDER BY modified_at, file_path)
               FILTER (file_format = 'Paradata') AS paradata_path,
           last(file_path ORDER BY modified_at, file_path)
               FILTER (file_format = 'Tabular') AS tabular_path,
           count(*) AS n_files
    FROM export_catalog JOIN export_files USING (file_path)
    WHERE reject_reason IS NULL
    GROUP BY ALL
)
SELECT *, paradata_path IS NOT NULL AND tabular_path IS NOT NULL AS is_complete,
       count(*) OVER (PARTITION BY survey_name) > 1 AS needs_version_choice
FROM paired
