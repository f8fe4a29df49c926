-- The pooled backtest of the baseline and the corrected forecasts on the dense grid.
WITH dense AS (WITH totals AS (SELECT * FROM (WITH raw AS (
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
),
base AS (
  SELECT g.task_id, g.pt_d, g.time_slice, g.req_cnt, g.hist_task_days,
         CASE WHEN g.hist_task_days > 0 THEN COALESCE(SUM(h.req_cnt), 0) / g.hist_task_days
              ELSE 0.0 END AS base_req_cnt
  FROM grid g
  LEFT JOIN totals h
    ON h.task_id = g.task_id AND h.time_slice = g.time_slice
   AND h.pt_d >= g.pt_d - 7 AND h.pt_d < g.pt_d
  GROUP BY g.task_id, g.pt_d, g.time_slice, g.req_cnt, g.hist_task_days
),
sums AS (
  SELECT b.*,
         (SELECT SUM(x.req_cnt) FROM base x WHERE x.task_id = b.task_id AND x.pt_d = b.pt_d
            AND x.time_slice BETWEEN b.time_slice - 11 AND b.time_slice) AS obs_12,
         (SELECT SUM(x.base_req_cnt) FROM base x WHERE x.task_id = b.task_id AND x.pt_d = b.pt_d
            AND x.time_slice BETWEEN b.time_slice - 11 AND b.time_slice) AS base_12,
         (SELECT SUM(x.req_cnt) FROM base x WHERE x.task_id = b.task_id AND x.pt_d = b.pt_d
            AND x.time_slice BETWEEN b.time_slice - 23 AND b.time_slice) AS obs_24,
         (SELECT SUM(x.base_req_cnt) FROM base x WHERE x.task_id = b.task_id AND x.pt_d = b.pt_d
            AND x.time_slice BETWEEN b.time_slice - 23 AND b.time_slice) AS base_24,
         (SELECT SUM(x.req_cnt) FROM base x WHERE x.task_id = b.task_id AND x.pt_d = b.pt_d
            AND x.time_slice <= b.time_slice) AS obs_cum,
         (SELECT SUM(x.base_req_cnt) FROM base x WHERE x.task_id = b.task_id AND x.pt_d = b.pt_d
            AND x.time_slice <= b.time_slice) AS base_cum,
         (SELECT COALESCE(SUM(x.req_cnt), 0) FROM base x WHERE x.task_id = b.task_id AND x.pt_d = b.pt_d
            AND x.time_slice > b.time_slice) AS actual_remain,
         (SELECT COALESCE(SUM(x.base_req_cnt), 0.0) FROM base x WHERE x.task_id = b.task_id
            AND x.pt_d = b.pt_d AND x.time_slice > b.time_slice) AS base_remain
  FROM base b
)
SELECT task_id, pt_d, time_slice, req_cnt, base_req_cnt, hist_task_days,
       CAST(obs_cum AS BIGINT) AS obs_cum, base_cum, CAST(actual_remain AS BIGINT) AS actual_remain,
       base_remain,
       base_remain * pow((obs_12 + 1.0) / (base_12 + 1.0), base_12 / (base_12 + 1000.0)) AS pred_win12,
       base_remain * pow((obs_24 + 1.0) / (base_24 + 1.0), base_24 / (base_24 + 1000.0)) AS pred_win24,
       base_remain * pow((obs_cum + 1.0) / (base_cum + 1.0), base_cum / (base_cum + 1000.0)) AS pred_win48
FROM sums)
SELECT COUNT(*) AS sample_cnt,
       CAST(SUM(actual_remain) AS BIGINT) AS actual_remain_sum,
       SUM(base_remain) AS base_pred_remain_sum,
       SUM(pred_win12) AS win12_pred_remain_sum,
       SUM(pred_win24) AS win24_pred_remain_sum,
       SUM(pred_win48) AS win48_pred_remain_sum,
       SUM(abs(base_remain - actual_remain)) / NULLIF(SUM(actual_remain), 0) AS base_wape,
       SUM(abs(pred_win12 - actual_remain)) / NULLIF(SUM(actual_remain), 0) AS win12_wape,
       SUM(abs(pred_win24 - actual_remain)) / NULLIF(SUM(actual_remain), 0) AS win24_wape,
       SUM(abs(pred_win48 - actual_remain)) / NULLIF(SUM(actual_remain), 0) AS win48_wape,
       (SUM(abs(base_remain - actual_remain)) - SUM(abs(pred_win12 - actual_remain))) / NULLIF(SUM(abs(base_remain - actual_remain)), 0) AS win12_error_reduction,
       (SUM(abs(base_remain - actual_remain)) - SUM(abs(pred_win24 - actual_remain))) / NULLIF(SUM(abs(base_remain - actual_remain)), 0) AS win24_error_reduction,
       (SUM(abs(base_remain - actual_remain)) - SUM(abs(pred_win48 - actual_remain))) / NULLIF(SUM(abs(base_remain - actual_remain)), 0) AS win48_error_reduction
FROM dense
WHERE time_slice <= 46 AND actual_remain > 0 AND base_remain > 0
