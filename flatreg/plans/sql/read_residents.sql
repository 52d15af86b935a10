SELECT * FROM residents
