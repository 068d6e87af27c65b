SELECT * FROM delivered_cells
