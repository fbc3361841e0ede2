SELECT * FROM (/*STORED_LINES*/) WHERE phase = 'updated'
