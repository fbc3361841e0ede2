SELECT * FROM (/*STORED_LINES*/) WHERE phase = 'executed'
