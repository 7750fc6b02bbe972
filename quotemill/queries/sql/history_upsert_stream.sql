-- uses: consolidated_history
SELECT * EXCLUDE (first_seen_at, snapshots) FROM consolidated_history
