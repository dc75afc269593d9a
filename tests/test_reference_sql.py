"""Each report against its DuckDB reference SQL, on the smallest tables and on the odd-rows copy."""

from __future__ import annotations

import pytest
from compare import compare, duck_connection

from stockroom.plans import deliveries, reports
from stockroom.plans.publish import publish_model
from stockroom.plans.reference_sql import reference_sql
from stockroom.model import load_model

SQL = reference_sql()

# Jobs that write tables first; compared through what they return.
WRITERS = {"load_model", "delivery_times"}


def run_job(spark, name, folder, tmp_path):
    if name == "load_model":
        return publish_model(load_model(spark, folder), str(tmp_path / "clean"))
    if name == "delivery_times":
        return deliveries.delivery_times(spark, folder)
    return getattr(reports, name)(spark, folder)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_reference_sql(spark, name, which, small_dir, request, tmp_path):
    folder = small_dir if which == "small" else request.getfixturevalue("odd_dir")
    con = duck_connection(folder)
    expected = con.execute(SQL[name]).fetchall()
    columns = [c[0] for c in con.description]
    df = run_job(spark, name, folder, tmp_path)
    assert df.columns == columns
    problem = compare([tuple(r) for r in df.collect()], expected)
    assert problem is None, problem


def test_every_sql_names_a_report():
    assert set(SQL) <= {n for n in dir(reports) if not n.startswith("_")} | WRITERS
