WITH named AS (
    SELECT file_path, string_split(file_path, '/')[-1] AS name, string_split(name[:-5], '_') AS pieces
    FROM export_files
), checked AS (
    SELECT *, CASE
        WHEN NOT ends_with(name, '.zip') THEN 'extension'
        WHEN len(pieces) < 4 THEN 'pieces'
        WHEN NOT regexp_full_match(pieces[-3], '[0-9]{1,9}') THEN 'version'
        WHEN pieces[-2] NOT IN ('Tabular', 'STATA', 'SPSS', 'Paradata') THEN 'format'
        WHEN pieces[-1] NOT IN ('All', 'Approved', 'InterviewerAssigned', 'ApprovedBySupervisor',
                                'ApprovedByHQ', 'ApprovedByHeadquarters') THEN 'status'
    END AS reject_reason, CASE WHEN reject_reason IS NULL THEN pieces END AS accepted
    FROM named
)
SELECT file_path, split_part(file_path, '/', 1) AS survey_name, reject_reason,
       array_to_string(accepted[:-4], '_') AS questionnaire,
       CAST(accepted[-3] AS INTEGER) AS version_number,
       questionnaire || '_' || version_number AS survey_version,
       CASE WHEN accepted[-2] = 'Paradata' THEN 'Paradata'
            WHEN accepted IS NOT NULL THEN 'Tabular' END AS file_format,
       accepted[-1] AS interview_status
FROM checked
