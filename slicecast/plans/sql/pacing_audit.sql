-- Daily rates of CPA violation, under-delivery and early budget exhaustion.
WITH flags AS (WITH log AS (
  SELECT DISTINCT task_id, pt_d, time_slice, req_cnt, eligible_cnt, win_cnt, alpha, cost, value
  FROM bid_log
  WHERE regexp_full_match(pt_d, '[0-9]{8}') AND try_strptime(pt_d, '%Y%m%d') IS NOT NULL
    AND time_slice BETWEEN 0 AND 47
), capped AS (
  SELECT l.task_id, CAST(strptime(l.pt_d, '%Y%m%d') AS DATE) AS pt_d, l.time_slice, l.cost, l.value,
         t.budget, t.target_cpa
  FROM log l JOIN tasks t ON t.task_id = l.task_id
  WHERE t.budget > 0
), cum AS (
  SELECT c.*,
         (SELECT SUM(x.cost) FROM capped x
           WHERE x.task_id = c.task_id AND x.pt_d = c.pt_d AND x.time_slice <= c.time_slice) AS cost_cum
  FROM capped c
)
SELECT task_id, pt_d,
       ANY_VALUE(budget) AS budget,
       SUM(cost) AS spend,
       SUM(cost) / ANY_VALUE(budget) AS spend_rate,
       CASE WHEN ANY_VALUE(target_cpa) IS NULL THEN NULL
            ELSE SUM(cost) > ANY_VALUE(target_cpa) * SUM(value) END AS cpa_violation,
       SUM(cost) < 0.9 * ANY_VALUE(budget) AS under_delivery,
       CAST(MIN(CASE WHEN cost_cum >= budget THEN time_slice END) AS INTEGER) AS exhaustion_slice,
       COALESCE(MIN(CASE WHEN cost_cum >= budget THEN time_slice END) < 40, FALSE) AS early_exhaustion
FROM cum
GROUP BY task_id, pt_d)
SELECT pt_d,
       COUNT(*) AS task_day_cnt,
       AVG(spend_rate) AS mean_spend_rate,
       AVG(CAST(cpa_violation AS DOUBLE)) AS cpa_violation_rate,
       AVG(CAST(under_delivery AS DOUBLE)) AS under_delivery_rate,
       AVG(CAST(early_exhaustion AS DOUBLE)) AS early_exhaustion_rate
FROM flags
GROUP BY pt_d
