-- The outcomes of the slice after each origin of the bid grid.
WITH log AS (
  SELECT DISTINCT task_id, pt_d, time_slice, req_cnt, eligible_cnt, win_cnt, alpha, cost, value
  FROM bid_log
  WHERE regexp_full_match(pt_d, '[0-9]{8}') AND try_strptime(pt_d, '%Y%m%d') IS NOT NULL
    AND time_slice BETWEEN 0 AND 47
), clean AS (
  SELECT task_id, CAST(strptime(pt_d, '%Y%m%d') AS DATE) AS pt_d, time_slice, req_cnt, eligible_cnt,
         win_cnt, alpha, cost, value
  FROM log
), days AS (
  SELECT DISTINCT task_id, pt_d FROM clean
), slots AS (
  SELECT CAST(range AS INTEGER) AS time_slice FROM range(48)
), grid AS (
  SELECT d.task_id, d.pt_d, s.time_slice,
         CAST(COALESCE(c.req_cnt, 0) AS BIGINT) AS req_cnt,
         CAST(COALESCE(c.win_cnt, 0) AS BIGINT) AS win_cnt,
         COALESCE(c.cost, 0.0) AS cost, COALESCE(c.value, 0.0) AS value,
         last_value(c.alpha IGNORE NULLS) OVER (
           PARTITION BY d.task_id, d.pt_d ORDER BY s.time_slice
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS alpha
  FROM days d
  JOIN slots s ON TRUE
  LEFT JOIN clean c ON c.task_id = d.task_id AND c.pt_d = d.pt_d AND c.time_slice = s.time_slice
)
SELECT task_id, pt_d, time_slice,
       lead(req_cnt) OVER d AS next_req, lead(win_cnt) OVER d AS next_win,
       lead(cost) OVER d AS next_cost, lead(value) OVER d AS next_value
FROM grid
WINDOW d AS (PARTITION BY task_id, pt_d ORDER BY time_slice)
