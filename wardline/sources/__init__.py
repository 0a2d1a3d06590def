"""Where data comes from: landed feed tables, landed CSV files and their headers."""
