SELECT * FROM reachable
