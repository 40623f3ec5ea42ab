-- uses: superseded_changes
SELECT * EXCLUDE (superseded) FROM superseded_changes
