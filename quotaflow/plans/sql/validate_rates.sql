SELECT row_no, rule, 'error' AS severity FROM (
  SELECT row_no, 'rep_required' AS rule FROM rep_rates WHERE sales_rep IS NULL OR trim(sales_rep, ' ') = ''
  UNION ALL SELECT row_no, 'tier1_required' FROM rep_rates WHERE tier1_rate IS NULL
  UNION ALL SELECT row_no, 'tier1_range' FROM rep_rates WHERE tier1_rate IS NULL OR tier1_rate < 0 OR tier1_rate > 100
  UNION ALL SELECT row_no, 'tier2_range' FROM rep_rates WHERE tier2_rate IS NULL OR tier2_rate < 0 OR tier2_rate > 100)
