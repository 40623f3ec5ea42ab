SELECT pallet_id, unit_id AS site_id, name AS site_name, month_start,
    (SELECT count(*) FROM pallet_lines line WHERE line.pallet_id = p.pallet_id AND kind = 'production')
        AS production_lines,
    (SELECT count(*) FROM pallet_lines line WHERE line.pallet_id = p.pallet_id AND kind = 'receipt_item')
        AS receipt_item_lines,
    (
        SELECT count(*)
        FROM (SELECT p.pallet_id)
        LEFT JOIN (FROM pallet_lines WHERE kind = 'production') USING (pallet_id)
        LEFT JOIN (FROM pallet_lines WHERE kind = 'receipt_item') USING (pallet_id)
    ) AS joined_rows
FROM (
    SELECT DISTINCT pallet_id, site_id, date_trunc('month', created_at)::DATE AS month_start
    FROM pallets
    WHERE pallet_id IS NOT NULL AND created_at >= DATE '2020-01-01'
) p
LEFT JOIN org_units site ON unit_id = p.site_id AND site.kind = 'site'
