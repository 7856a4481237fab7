-- uses: weekly_cells
SELECT * FROM weekly_cells
