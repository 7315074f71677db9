"""Tests that the CLI exposes every query and forwards its options."""

import pytest

from settlebook import cli
from settlebook.catalog import discover_queries
from tests.support import april
from tests.support.tables import write_tables


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(discover_queries()) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(("run_date", "lines"), [("2025-07-01", 6), ("2025-07-02", 0)])
def test_runs_query_with_options_and_saves_result(
    spark, tmp_path, store, run_date, lines
):
    folder = write_tables(tmp_path, **april.tables())
    cli.main(["filter_order_window", folder, "--run-date", run_date, "--save", store])
    assert spark.read.parquet(store).count() == lines
