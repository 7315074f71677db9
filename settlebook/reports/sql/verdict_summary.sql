SELECT ['month_campaign', 'month', 'campaign', 'all'][grouping(order_month, campaign_id) + 1] AS grain,
       order_month, campaign_id,
       count(*) FILTER (gap = 0) AS ok_orders,
       count(*) FILTER (gap > 0) AS overpaid_orders,
       count(*) FILTER (gap < 0) AS underpaid_orders,
       coalesce(sum(worth), 0) AS due, coalesce(sum(points + settled), 0) AS received,
       coalesce(sum(-gap) FILTER (gap < 0), 0) AS shortfall,
       coalesce(sum(gap) FILTER (gap > 0), 0) AS excess
FROM (SELECT *, points + settled - worth AS gap FROM paid_orders)
GROUP BY CUBE (order_month, campaign_id)
