-- Each distinct row of the labelled log once.
SELECT DISTINCT * FROM train_log
