"""DuckDB reference queries that independently compute expected results for testing the jobs."""

from importlib.resources import files

_FOLDER = files("vaultloom.llm") / "sql"

LARGEST_INNER_PRODUCTS_SQL = (_FOLDER / "largest_inner_products.sql").read_text(
    encoding="utf-8"
)
SHINGLE_COMPONENTS_SQL = (_FOLDER / "shingle_components.sql").read_text(
    encoding="utf-8"
)
