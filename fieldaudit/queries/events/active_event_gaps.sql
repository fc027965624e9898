-- uses: active_events
SELECT survey_name, interview__id, event_order, event, variable_name, roster_level, timestamp_local,
       gap_micros / 1e6 AS gap_seconds,
       CASE WHEN gap_seconds >= 0 THEN gap_seconds END AS duration_seconds,
       coalesce(gap_seconds < -180, false) AS is_clock_change
FROM active_events
