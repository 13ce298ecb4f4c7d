SELECT earlier.*, later.end_date AS next_end
FROM exported_tenancies AS earlier
LEFT JOIN exported_tenancies AS later
  ON later.portfolio_id = earlier.portfolio_id AND later.exported_at = earlier.next_at
 AND later.mandate_id = earlier.mandate_id AND later.tenant IS NOT DISTINCT FROM earlier.tenant
WHERE earlier.in_notice
