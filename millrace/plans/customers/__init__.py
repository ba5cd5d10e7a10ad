"""Customer master data: medallion layers, cleaning, change detection and account linking."""
