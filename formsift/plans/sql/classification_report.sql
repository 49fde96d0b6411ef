WITH judged AS (SELECT * FROM $logged_predictions WHERE label IS NOT NULL AND predicted IS NOT NULL)
SELECT * FROM $report_lines
