-- uses: valid_uploads
SELECT * EXCLUDE (received_at) FROM valid_uploads
