SELECT doc_no, period, kind, amount FROM sheet_cells WHERE amount <> 0
