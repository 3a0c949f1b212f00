"""Sources: landed tables, staged elements, documents, CSV files and fetches."""
