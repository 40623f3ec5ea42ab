-- uses: pallet_line_counts, site_hierarchy
SELECT site_id, month_start,
    count(*) FILTER (production_lines > 0 AND receipt_item_lines = 0) AS produced_only,
    count(*) FILTER (production_lines = 0 AND receipt_item_lines > 0) AS received_only,
    count(*) FILTER (production_lines > 0 AND receipt_item_lines > 0) AS produced_and_received,
    count(*) FILTER (production_lines = 0 AND receipt_item_lines = 0) AS neither,
    sum(production_lines)::BIGINT AS production_lines, sum(receipt_item_lines)::BIGINT AS receipt_item_lines
FROM pallet_line_counts SEMI JOIN site_hierarchy USING (site_id)
GROUP BY site_id, month_start
