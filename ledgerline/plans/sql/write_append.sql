-- The feed as appended in daily batches, with each row's batch run id.
SELECT *, 'b' || strftime(ingest_ts, '%Y%m%d') AS bz_run_id FROM account_changes
