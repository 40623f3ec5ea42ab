-- uses: pallets_produced, site_hierarchy
SELECT * FROM pallets_produced SEMI JOIN site_hierarchy USING (site_id)
