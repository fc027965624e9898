WITH cut_offs AS (
    SELECT interview__id, min(event_order) AS cut_off
    FROM paradata
    WHERE event IN ('RejectedBySupervisor', 'OpenedBySupervisor', 'RejectedByHQ', 'OpenedByHQ')
    GROUP BY ALL
)
SELECT DISTINCT survey_name, interview__id, event_order, survey_version, event, responsible,
       timestamp_utc, parameters
FROM paradata LEFT JOIN cut_offs USING (interview__id)
WHERE role = 1 AND (cut_off IS NULL OR event_order < cut_off)
