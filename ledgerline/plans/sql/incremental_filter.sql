-- Account rows changed at or after the last successful load of bz_account by job 1.
WITH w AS (
  SELECT coalesce(max(load_timestamp), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS w
  FROM object_run_stats
  WHERE job_id = 1 AND target_object = 'bz_account' AND status = 'SUCCESS'
)
SELECT s.* FROM account_snapshot s, w WHERE s.row_update_stp >= w.w
