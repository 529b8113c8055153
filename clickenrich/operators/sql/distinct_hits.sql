SELECT DISTINCT * FROM hits
