-- uses: actions
SELECT asset, ex_date AS split_date, new_shares / old_shares AS ratio
FROM actions
WHERE kind = 'split' AND new_shares > 0 AND old_shares > 0
