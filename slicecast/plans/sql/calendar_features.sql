-- Weekday, weekend, holiday and promotion flags of every slice total.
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
GROUP BY 1, 2, 3))
SELECT t.task_id, t.pt_d, t.time_slice,
       CAST(isodow(t.pt_d) - 1 AS INTEGER) AS weekday,
       isodow(t.pt_d) IN (6, 7) AS is_weekend,
       c.is_holiday, c.is_promotion
FROM totals t
LEFT JOIN day_calendar c ON c.pt_d = t.pt_d
