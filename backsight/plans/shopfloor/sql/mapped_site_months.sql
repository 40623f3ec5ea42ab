-- uses: zero_filled_counts
SELECT * FROM zero_filled_counts LEFT JOIN crm_mapping USING (site_id)
