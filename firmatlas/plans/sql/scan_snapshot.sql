SELECT * FROM establishments WHERE snapshot_month = (SELECT max(snapshot_month) FROM establishments)
