-- First and latest non-shadow issue of each task-day forecast issued at least twice.
WITH issues AS (
  SELECT DISTINCT * FROM daily_forecasts
  WHERE NOT suffix(model_version, '-shadow') AND forecast_req IS NOT NULL
)
SELECT task_id, pt_d,
       COUNT(*) AS issue_cnt,
       arg_min(forecast_req, issued_at) AS first_forecast,
       arg_max(forecast_req, issued_at) AS last_forecast,
       arg_max(forecast_req, issued_at) - arg_min(forecast_req, issued_at) AS revision,
       MAX(issued_at) AS last_issued_at
FROM issues
GROUP BY task_id, pt_d
HAVING COUNT(*) >= 2
