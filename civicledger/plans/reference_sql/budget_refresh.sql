SELECT * FROM (/*STORED_LINES*/)
