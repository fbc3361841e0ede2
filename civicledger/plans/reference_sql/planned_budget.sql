SELECT * FROM (/*STORED_LINES*/) WHERE phase = 'planned'
