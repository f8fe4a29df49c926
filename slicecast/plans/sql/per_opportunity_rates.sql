-- Cost, value and wins per request of each cleaned bid-log row.
WITH log AS (
  SELECT DISTINCT task_id, pt_d, time_slice, req_cnt, eligible_cnt, win_cnt, alpha, cost, value
  FROM bid_log
  WHERE regexp_full_match(pt_d, '[0-9]{8}') AND try_strptime(pt_d, '%Y%m%d') IS NOT NULL
    AND time_slice BETWEEN 0 AND 47
), clean AS (
  SELECT task_id, CAST(strptime(pt_d, '%Y%m%d') AS DATE) AS pt_d, time_slice, req_cnt, eligible_cnt,
         win_cnt, alpha, cost, value
  FROM log
)
SELECT task_id, pt_d, time_slice,
       cost / NULLIF(req_cnt, 0) AS cost_per_req,
       value / NULLIF(req_cnt, 0) AS value_per_req,
       CAST(win_cnt AS DOUBLE) / NULLIF(req_cnt, 0) AS win_per_req
FROM clean
