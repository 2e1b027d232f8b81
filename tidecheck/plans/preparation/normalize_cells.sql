-- uses: clean_sampling
SELECT * EXCLUDE (sheet, received_at) FROM clean_sampling
