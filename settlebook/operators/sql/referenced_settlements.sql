SELECT settlements.*, bank_day AS paid_on, period
FROM settlements JOIN referenced USING (bank_order_id)
