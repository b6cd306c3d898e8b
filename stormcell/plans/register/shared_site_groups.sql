WITH RECURSIVE {{sites}}
SELECT * FROM sites
