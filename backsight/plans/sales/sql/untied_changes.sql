-- uses: raw_change_log, tied_changes
SELECT * FROM raw_change_log WHERE id NOT IN (SELECT id FROM tied_changes)
