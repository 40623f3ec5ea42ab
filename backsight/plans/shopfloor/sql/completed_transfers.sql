SELECT *
FROM stock_transfers
WHERE transfer_id IS NOT NULL
    AND CASE direction WHEN 'inbound' THEN transfer_status = 'completed' WHEN 'outbound' THEN status = 1 END
