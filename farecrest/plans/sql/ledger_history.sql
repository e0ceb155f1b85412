-- Every attempt of every run, latest first.
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY ended_at DESC, entry_id DESC) AS recency,
       count(*) OVER (PARTITION BY run_id) AS attempts,
       entry_id, CAST(started_at AS TIMESTAMP) AS started_at, CAST(ended_at AS TIMESTAMP) AS ended_at, outcome, error, accepted, rejected, inserted
FROM (SELECT DISTINCT * FROM run_ledger)
