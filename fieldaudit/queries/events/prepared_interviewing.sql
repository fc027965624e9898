-- uses: paradata_prepared, interviewing_events
SELECT * FROM paradata_prepared SEMI JOIN interviewing_events USING (interview__id, event_order)
