SELECT * FROM order_pulls QUALIFY pulled_on = max(pulled_on) OVER (PARTITION BY closing_month)
