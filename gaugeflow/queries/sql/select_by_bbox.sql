SELECT * FROM stations WHERE latitude BETWEEN -26 AND -18 AND longitude BETWEEN -52 AND -42
