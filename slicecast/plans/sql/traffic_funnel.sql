-- Supply, eligible and won traffic per task-day of the cleaned bid log, with pass-through rates.
WITH log AS (
  SELECT DISTINCT task_id, pt_d, time_slice, req_cnt, eligible_cnt, win_cnt, alpha, cost, value
  FROM bid_log
  WHERE regexp_full_match(pt_d, '[0-9]{8}') AND try_strptime(pt_d, '%Y%m%d') IS NOT NULL
    AND time_slice BETWEEN 0 AND 47
)
SELECT task_id, CAST(strptime(pt_d, '%Y%m%d') AS DATE) AS pt_d,
       CAST(SUM(req_cnt) AS BIGINT) AS req_cnt,
       CAST(SUM(eligible_cnt) AS BIGINT) AS eligible_cnt,
       CAST(SUM(win_cnt) AS BIGINT) AS win_cnt,
       CAST(SUM(eligible_cnt) AS DOUBLE) / NULLIF(SUM(req_cnt), 0) AS eligible_rate,
       CAST(SUM(win_cnt) AS DOUBLE) / NULLIF(SUM(eligible_cnt), 0) AS win_rate
FROM log
GROUP BY 1, 2
