WITH RECURSIVE {{firms}}
SELECT * FROM firms
