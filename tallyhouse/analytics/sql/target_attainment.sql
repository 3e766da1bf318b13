WITH labelled AS (
  SELECT *, (CASE
      WHEN label LIKE '%0000%' THEN NULL
      WHEN label SIMILAR TO '\d\d?-\d{4}' THEN try_strptime(label, '%m-%Y')
      WHEN label SIMILAR TO '[A-Za-z]+-\d\d' THEN try_strptime(label, ['%b-%y', '%B-%y'])
      WHEN label SIMILAR TO '[A-Za-z]{3} \d{4}' THEN try_strptime(label, '%b %Y')
    END)::DATE AS month_start
  FROM (SELECT *, trim(month_label, ' ') AS label FROM raw_sales_targets)
),
planned AS (
  SELECT month_start, category, arg_max(target, src_pos) AS target
  FROM labelled
  WHERE month_start IS NOT NULL AND category IS NOT NULL AND target IS NOT NULL
  GROUP BY ALL
)
SELECT month_start, category, target, coalesce(revenue, 0) AS revenue,
       coalesce(revenue, 0)::DOUBLE / nullif(target, 0)::DOUBLE AS attainment
FROM planned FULL JOIN category_months USING (month_start, category)
WHERE category IS NOT NULL
