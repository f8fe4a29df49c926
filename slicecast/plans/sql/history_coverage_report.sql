-- Per task and evaluation day: present slices, the thinnest history and whether the day passes the gate.
WITH b AS (WITH totals AS (SELECT * FROM (WITH raw AS (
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
base AS (
  SELECT e.task_id, e.pt_d, e.time_slice, e.req_cnt,
         COALESCE(AVG(h.req_cnt), 0.0) AS base_req_cnt,
         CAST(COUNT(h.req_cnt) AS INTEGER) AS hist_day_cnt
  FROM totals e
  LEFT JOIN totals h
    ON h.task_id = e.task_id AND h.time_slice = e.time_slice
   AND h.pt_d >= e.pt_d - 7 AND h.pt_d < e.pt_d
  WHERE e.pt_d BETWEEN DATE '2026-06-06' AND DATE '2026-06-06'
  GROUP BY e.task_id, e.pt_d, e.time_slice, e.req_cnt
)
SELECT *, MIN(hist_day_cnt) OVER (PARTITION BY task_id, pt_d) AS min_hist_day_cnt FROM base)
SELECT task_id, pt_d,
       CAST(COUNT(*) AS INTEGER) AS present_slice_cnt,
       CAST(MIN(hist_day_cnt) AS INTEGER) AS min_hist_day_cnt,
       MIN(hist_day_cnt) >= 3 AS passes_history_gate,
       CAST(SUM(req_cnt) AS BIGINT) AS day_req_cnt
FROM b
GROUP BY task_id, pt_d
