SELECT * FROM ingested
