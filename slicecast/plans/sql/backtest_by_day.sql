-- The observed-grid backtest per evaluation day.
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
base AS (
  SELECT e.task_id, e.pt_d, e.time_slice, e.req_cnt,
         COALESCE(AVG(h.req_cnt), 0.0) AS base_req_cnt,
         CAST(COUNT(h.req_cnt) AS INTEGER) AS hist_day_cnt
  FROM totals e
  LEFT JOIN totals h
    ON h.task_id = e.task_id AND h.time_slice = e.time_slice
   AND h.pt_d >= e.pt_d - 7 AND h.pt_d < e.pt_d
  WHERE e.pt_d BETWEEN DATE '2026-05-11' AND DATE '2026-06-14'
  GROUP BY e.task_id, e.pt_d, e.time_slice, e.req_cnt
),
win AS (
  SELECT *,
    SUM(req_cnt) OVER (d ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS obs_win12,
    SUM(req_cnt) OVER (d ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS obs_win24,
    SUM(req_cnt) OVER (d ROWS BETWEEN 47 PRECEDING AND CURRENT ROW) AS obs_win48,
    SUM(base_req_cnt) OVER (d ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS base_win12,
    SUM(base_req_cnt) OVER (d ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS base_win24,
    SUM(base_req_cnt) OVER (d ROWS BETWEEN 47 PRECEDING AND CURRENT ROW) AS base_win48,
    COALESCE(SUM(req_cnt) OVER (d ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS actual_remain,
    COALESCE(SUM(base_req_cnt) OVER (d ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0.0) AS base_remain
  FROM base
  WINDOW d AS (PARTITION BY task_id, pt_d ORDER BY time_slice)
), pred AS (
  SELECT *,
    base_remain * pow((obs_win12 + 1.0) / (base_win12 + 1.0), base_win12 / (base_win12 + 1000.0)) AS pred_win12,
    base_remain * pow((obs_win24 + 1.0) / (base_win24 + 1.0), base_win24 / (base_win24 + 1000.0)) AS pred_win24,
    base_remain * pow((obs_win48 + 1.0) / (base_win48 + 1.0), base_win48 / (base_win48 + 1000.0)) AS pred_win48,
    (time_slice <= 46 AND actual_remain > 0 AND base_remain > 0) AS is_sample
  FROM win
)
SELECT pt_d, COUNT(*) AS sample_cnt,
       CAST(SUM(actual_remain) AS BIGINT) AS actual_remain_sum,
       SUM(abs(base_remain - actual_remain)) / NULLIF(SUM(actual_remain), 0) AS base_wape,
       SUM(abs(pred_win12 - actual_remain)) / NULLIF(SUM(actual_remain), 0) AS win12_wape,
       SUM(abs(pred_win24 - actual_remain)) / NULLIF(SUM(actual_remain), 0) AS win24_wape,
       SUM(abs(pred_win48 - actual_remain)) / NULLIF(SUM(actual_remain), 0) AS win48_wape,
       (SUM(abs(base_remain - actual_remain)) - SUM(abs(pred_win12 - actual_remain))) / NULLIF(SUM(abs(base_remain - actual_remain)), 0) AS win12_error_reduction,
       (SUM(abs(base_remain - actual_remain)) - SUM(abs(pred_win24 - actual_remain))) / NULLIF(SUM(abs(base_remain - actual_remain)), 0) AS win24_error_reduction,
       (SUM(abs(base_remain - actual_remain)) - SUM(abs(pred_win48 - actual_remain))) / NULLIF(SUM(abs(base_remain - actual_remain)), 0) AS win48_error_reduction
FROM pred
WHERE is_sample
GROUP BY pt_d
