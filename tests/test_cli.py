"""End-to-end CLI tests, from raw files to printed results."""

import pytest

from shopledger import Dataset
from shopledger.cli import MODELS, STREAMS, main
from shopledger.queries import get_all_queries
from shopledger.sources.dataset import SCHEMAS
from tests.small_export import FILES, write_export


@pytest.fixture
def shopledger(spark, capsys):
    def run_cli(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


@pytest.fixture(scope="module")
def landing_dir(spark, messy_dir, tmp_path_factory):
    """Copy the messy dataset with one directory per table, so that new files can be added."""
    landing = Dataset(spark, str(tmp_path_factory.mktemp("landing")))
    for name in SCHEMAS:
        Dataset(spark, messy_dir)[name].write.parquet(landing.path(name))
    return landing.folder


def test_batch_commands_run_end_to_end(shopledger, tmp_path):
    raw_dir, clean_dir, data_dir, out_dir = (
        tmp_path / name for name in ["raw", "clean", "data", "out"]
    )
    write_export(raw_dir)
    assert "|clean_orders|4|" in shopledger("clean", raw_dir, clean_dir)
    assert "|raw_customers|repeated_customer|2|" in shopledger(
        "quarantine", raw_dir, out_dir
    )
    assert "|order_items|5|" in shopledger("publish", clean_dir, data_dir)
    assert "|items_without_order|1|" in shopledger("check", data_dir, out_dir)
    assert "|2018-03|8.00|" in shopledger("kpis", data_dir, out_dir, "--year", 2018)
    assert "|repeat|1|100.00|" in shopledger("customers", data_dir, out_dir)
    assert "|112.01|2|1|56.005|" in shopledger("dashboard", data_dir, out_dir)
    assert "|SP|112.01|2|" in shopledger("workbook", data_dir, out_dir)
    assert "|112.01|" in shopledger(
        "query", "total_revenue", data_dir, "--save", out_dir
    )
    assert "|3|" in shopledger("sql", data_dir, "SELECT count(*) FROM products")


def test_run_command_accepts_file_name_override(shopledger, tmp_path):
    raw_dir = write_export(tmp_path / "raw", orders=None, purchases=FILES["orders"])
    stdout = shopledger(
        "run", raw_dir, tmp_path / "out", "--file", "orders=purchases.csv"
    )
    assert "|2017-08|100.00|1|100.0|" in stdout


def test_embedded_newlines_require_multi_line_flag(shopledger, tmp_path):
    raw_dir = write_export(
        tmp_path / "raw", products=FILES["products"] + 'p4,"two\nlines"\n'
    )
    assert main(["clean", raw_dir, str(tmp_path / "out")]) == 1
    assert "|clean_products|4|" in shopledger(
        "clean", raw_dir, tmp_path / "out", "--multi-line"
    )


def test_load_command_is_idempotent(shopledger, tmp_path):
    raw_dir = write_export(tmp_path / "raw")
    assert "|inserted|4|" in shopledger("load", raw_dir, tmp_path / "store")
    assert "|unchanged|4|" in shopledger(
        "load", raw_dir, tmp_path / "store", "--publish", tmp_path
    )
    assert "|unchanged|4|" in shopledger(
        "load", raw_dir, tmp_path / "other", "--start-from", tmp_path
    )


def test_restate_command_prints_monthly_results(shopledger, messy_dir, tmp_path):
    assert "|2017-07|" in shopledger("restate", messy_dir, tmp_path)


def test_ingest_command_prints_per_file_summary(shopledger, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text(FILES["order_items"])
    assert "a.csv|7|0|1|1|5|127.01|" in shopledger(
        "ingest", tmp_path / "inbox", tmp_path / "out"
    )


@pytest.mark.parametrize("job", STREAMS)
def test_every_stream_runs(shopledger, landing_dir, tmp_path, job):
    assert "onlyshowingtop1row" in shopledger(
        "stream", job, landing_dir, tmp_path, "--rows", 1
    )


@pytest.mark.parametrize("model", MODELS)
def test_every_model_trains(shopledger, messy_dir, tmp_path, model):
    assert "onlyshowingtop1row" in shopledger(
        "train", model, messy_dir, tmp_path, "--rows", 1
    )


def test_queries_command_lists_all_queries(shopledger):
    assert len(shopledger("queries").splitlines()) == len(get_all_queries())


def test_missing_input_is_reported_without_traceback(spark, capsys, tmp_path):
    raw_dir = write_export(tmp_path / "raw", products=None)
    assert main(["run", raw_dir, str(tmp_path / "out")]) == 1
    assert capsys.readouterr().err == f"{raw_dir}/products.csv does not exist.\n"
