SELECT * FROM decoded_cells
