SELECT * FROM dwellings
