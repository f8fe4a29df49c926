-- The complete 48-slice grid of each task and evaluation day, zero-filled.
WITH totals AS (SELECT * FROM (WITH raw AS (
  SELECT *, regexp_extract(time_slice, '^\s*([0-9]+)\s*$', 1) AS digits FROM traffic
), valid AS (
  SELECT DISTINCT task_id, pt_d, time_slice, req_cnt, placement, ingest_ts, digits
  FROM raw
  WHERE task_id IS NOT NULL
    AND regexp_full_match(pt_d, '[0-9]{8}') AND try_strptime(pt_d, '%Y%m%d') IS NOT NULL
    AND digits <> '' AND try_cast(digits AS INTEGER) BETWEEN 0 AND 47
    AND req_cnt IS NOT NULL AND req_cnt >= 0
)
SELECT task_id,
       CAST(strptime(pt_d, '%Y%m%d') AS DATE) AS pt_d,
       CAST(digits AS INTEGER) AS time_slice,
       CAST(SUM(req_cnt) AS BIGINT) AS req_cnt,
       COUNT(*) AS row_cnt,
       MAX(ingest_ts) AS last_ingest_ts
FROM valid
GROUP BY 1, 2, 3)),
eval_days AS (
  SELECT DATE '2026-06-06' AS pt_d
),
task_days AS (
  SELECT DISTINCT task_id, pt_d FROM totals
),
grid_days AS (
  SELECT d.task_id, e.pt_d,
         CAST(COUNT(DISTINCT CASE WHEN d.pt_d < e.pt_d THEN d.pt_d END) AS INTEGER) AS hist_task_days
  FROM eval_days e
  JOIN task_days d ON d.pt_d BETWEEN e.pt_d - 7 AND e.pt_d
  GROUP BY d.task_id, e.pt_d
),
slots AS (
  SELECT CAST(range AS INTEGER) AS time_slice FROM range(48)
),
grid AS (
  SELECT g.task_id, g.pt_d, s.time_slice, g.hist_task_days,
         CAST(COALESCE(t.req_cnt, 0) AS BIGINT) AS req_cnt,
         t.req_cnt IS NOT NULL AS is_present
  FROM grid_days g
  JOIN slots s ON TRUE
  LEFT JOIN totals t ON t.task_id = g.task_id AND t.pt_d = g.pt_d AND t.time_slice = s.time_slice
)
SELECT task_id, pt_d, time_slice, req_cnt, is_present FROM grid
