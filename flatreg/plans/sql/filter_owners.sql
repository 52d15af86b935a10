-- Without lists every owner row is kept.
SELECT * FROM residents
