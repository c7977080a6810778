"""Test table sources, delimited text exports, and the shared checkpoint directory."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from tests import awkward, shop
from tests.support import frame, collect_sorted, table
from tillbook.jobs.tables import import_tables
from tillbook.schemas import TABLE_SCHEMAS, SchemaError
from tillbook.session import (
    run_concurrently,
    materialize,
    new_scratch_path,
    ensure_checkpoint_dir,
)
from tillbook.sources.delimited import read_export, write_export
from tillbook.sources.tables import DatabaseSource, DataFrameSource, Layered, load_table


def test_load_table_conforms_to_declared_schema(spark):
    raw_df = frame(
        spark,
        [(5, "x", 1, 0)],
        unit_price="int",
        description="string",
        PRODUCT_ID="int",
    )
    loaded_df = load_table(
        DataFrameSource(products=raw_df.selectExpr("*", "0 AS extra")), "products"
    )
    assert loaded_df.dtypes == list(TABLE_SCHEMAS["products"].items())
    assert collect_sorted(loaded_df) == [(1, "x", 5)]


def test_missing_column_or_table_raises(spark, shop_source):
    with pytest.raises(SchemaError, match="unit_price"):
        load_table(
            DataFrameSource(products=shop_source.read("products").drop("unit_price")),
            "products",
        )
    with pytest.raises(AnalysisException):
        shop_source.read("no_such_table")


def test_layered_sources_are_searched_in_order(spark, shop_source):
    table(spark, "products", [(5, "five", 5)]).createOrReplaceGlobalTempView("products")
    layered = Layered(DatabaseSource(spark, "global_temp"), shop_source)
    assert collect_sorted(load_table(layered, "products")) == [(5, "five", 5)]
    assert load_table(layered, "employees").count() == len(shop.EMPLOYEES)
    assert not layered.has("no_such_table")


@pytest.mark.parametrize("delimiter", [",", "\t"])
def test_export_round_trips_arbitrary_text(spark, tmp_path, delimiter):
    # Synthetic fuzz strings, deliberately garbled with special characters.
    rng = Random(3)
    alphabet = 'a,"\\\n\r\t #\0\ufeff\u2028'
    fuzz_strings = ["".join(rng.choices(alphabet, k=n % 6 + 1)) for n in range(900)]
    texts = [*awkward.EDGE_STRINGS, *fuzz_strings, "long " * 50_000, None]
    products_df = table(
        spark, "products", [(n, text, None) for n, text in enumerate(texts)]
    )
    write_export(products_df, str(tmp_path / "export"), delimiter)
    loaded_df = read_export(spark, str(tmp_path / "export"), "products", delimiter)
    assert collect_sorted(loaded_df) == [
        (n, text or None, None) for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        (
            "receipts",
            [
                (1, None, time)
                for time in [*awkward.EDGE_TIMESTAMPS, "0001-01-01 00:00:00"]
            ],
        ),
        (
            "receipt_lines",
            [(None,) * 4, (None,) * 4, (-(2**63), 1, -3, "9999999999999999.99")],
        ),
        (
            "employees",
            [(1, *"abc", day, 0, 1, 1, 1) for day in ["1582-10-10", "9999-12-31"]],
        ),
    ],
)
def test_export_round_trips_timestamps_decimals_and_all_null_rows(
    spark, tmp_path, name, rows
):
    input_df = table(spark, name, rows)
    write_export(input_df, str(tmp_path / name))
    assert collect_sorted(
        read_export(spark, str(tmp_path / name), name)
    ) == collect_sorted(input_df)


def test_export_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "UNIT_PRICE,note,product_id,description\n1.50,x,7,tea\n"
    )
    assert collect_sorted(read_export(spark, str(tmp_path), "products")) == [
        (7, "tea", 1.5)
    ]


@pytest.mark.parametrize(
    ("files", "error"),
    [
        (["product_id,description\n7,tea\n"], SchemaError),
        (["product_id,description,unit_price\n7,tea,dear\n"], Py4JJavaError),
        (
            [
                "product_id,description,unit_price\n7,a,1\n",
                "unit_price,description,product_id\n1,a,8\n",
            ],
            Py4JJavaError,
        ),
    ],
)
def test_importing_malformed_export_commits_nothing(warehouse, tmp_path, files, error):
    (tmp_path / "products").mkdir()
    for i, text in enumerate(files):
        (tmp_path / "products" / f"{i}.csv").write_text(text)
    with pytest.raises(error):
        import_tables(str(tmp_path), warehouse, ["products"])
    assert warehouse.snapshot().version == 0


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3
    assert new_scratch_path(spark, "x").startswith(checkpoint_dir)


def test_cluster_requires_explicit_checkpoint_dir():
    fake_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    fake_session = SimpleNamespace(conf={}, sparkContext=fake_context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(fake_session)


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
