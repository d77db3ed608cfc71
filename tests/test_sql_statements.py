"""Every query that has a SQL statement stating its result matches it (DuckDB over the same tables)."""

from pathlib import Path

import pytest

from jobtide.plans import queries
from tests.compare import diff

SQL_DIR = Path(queries.__file__).parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_its_sql_statement(spark, data_dir, name, folder):
    base = f"{data_dir}/{folder}"
    d = diff(getattr(queries, name)(spark, base), base, (SQL_DIR / f"{name}.sql").read_text())
    assert d is None, d
