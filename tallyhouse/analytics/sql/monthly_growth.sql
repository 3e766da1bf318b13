SELECT category, month_start, revenue,
       (SELECT sum(revenue) FROM category_months o
        WHERE o.category IS NOT DISTINCT FROM m.category
          AND o.month_start BETWEEN date_trunc('year', m.month_start) AND m.month_start
       )::DECIMAL(20, 2) AS ytd_revenue,
       revenue::DOUBLE / (
         SELECT revenue::DOUBLE FROM category_months o
         WHERE o.category IS NOT DISTINCT FROM m.category AND o.revenue > 0
           AND o.month_start = m.month_start - INTERVAL 1 MONTH) - 1 AS mom_growth,
       revenue::DOUBLE / (
         SELECT revenue::DOUBLE FROM category_months o
         WHERE o.category IS NOT DISTINCT FROM m.category AND o.revenue > 0
           AND o.month_start = m.month_start - INTERVAL 1 YEAR) - 1 AS yoy_growth
FROM category_months m
