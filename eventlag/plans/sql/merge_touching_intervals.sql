-- Named periods merged into disjoint intervals (overlapping or touching).
WITH o AS (
  SELECT start_date, end_date,
         max(end_date) OVER (ORDER BY start_date, end_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM named_periods
), g AS (
  SELECT start_date, end_date,
         sum(CASE WHEN prev_end IS NULL OR start_date > prev_end THEN 1 ELSE 0 END)
           OVER (ORDER BY start_date, end_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM o
)
SELECT min(start_date) AS start_date, max(end_date) AS end_date, count(*) AS n_merged FROM g GROUP BY grp
