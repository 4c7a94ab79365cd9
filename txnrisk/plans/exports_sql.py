"""DuckDB reference query for the sorted export. The other exports return the training table."""

EXPORTED_HISTORY = """
SELECT *, row_number() OVER (ORDER BY user_id, created_date, id) AS export_position FROM transactions
"""
