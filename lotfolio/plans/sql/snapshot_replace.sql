-- uses: position_snapshot
SELECT * FROM position_snapshot
