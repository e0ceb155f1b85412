-- Pairs of merges that wrote the same table at the same time.
WITH start AS (
    SELECT job_run, ts AS began, regexp_extract(message, '^merge started: table=([^ ]*)', 1) AS curated_table
    FROM merge_log WHERE starts_with(message, 'merge started: table=')
    QUALIFY row_number() OVER (PARTITION BY job_run ORDER BY ts, event_id) = 1
), merge AS (
    SELECT job_run, began, curated_table, (SELECT max(ts) FROM merge_log l WHERE l.job_run = start.job_run) AS ended FROM start
)
SELECT a.curated_table, a.job_run AS first_run, b.job_run AS second_run,
       CAST(b.began AS TIMESTAMP) AS overlap_start, CAST(least(a.ended, b.ended) AS TIMESTAMP) AS overlap_end
FROM merge a JOIN merge b ON a.curated_table = b.curated_table AND (a.began, a.job_run) < (b.began, b.job_run)
WHERE b.began < least(a.ended, b.ended)
