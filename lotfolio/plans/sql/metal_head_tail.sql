-- uses: metal_panel
(SELECT 'head' AS section, * FROM metal_panel ORDER BY quote_date LIMIT 5)
UNION ALL
(SELECT 'tail', * FROM metal_panel ORDER BY quote_date DESC LIMIT 5)
