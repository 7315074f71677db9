SELECT bank_order_id, bank_day AS bank_order_date, period, first_seq, document_rows FROM referenced
