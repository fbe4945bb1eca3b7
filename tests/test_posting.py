"""Test bucketing, compaction and exactly-once posting for ledgers stored as catalog tables."""

import re
import uuid
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from lotfolio.cli import main
from lotfolio.jobs.posting import CatalogLedgers
from lotfolio.jobs.year_end import closed_books
from lotfolio.operators.trades import PER_ACCOUNT_KEYS
from lotfolio.schemas import INPUT_SCHEMAS
from lotfolio.sinks.catalog_table import CatalogTable
from lotfolio.sinks.editions import ConcurrentWriteError
from lotfolio.sources.tables import ParquetTables
from tests.comparison import plan
from tests.tables import make_dataframe, stop, collect_sorted

TODAY = date(2024, 1, 30)
UPLOADS = """import_id,account_id,side,asset,trade_time,quantity,unit_price
7,1,buy,A,2020-01-01,4,10
3,1,buy,A,,2,30
3,1,buy,A,,2,30
5,1,sell,A,,5,1
6,1,gift,A,,5,1
9,2,sell,B,,1,1"""
POSTED = [(3, "buy", 41), (5, "sell", 1), (7, "buy", 42), (9, "sell", 2)]


@pytest.fixture
def ledgers(spark, tmp_path):
    ledgers = CatalogLedgers(spark, str(tmp_path), f"{tmp_path.name}_")
    buys = make_dataframe(
        spark,
        "buys",
        "trade_id,account_id,asset,trade_ts,quantity,unit_price\n40,1,A,2023-01-01,3,20",
    )
    ledgers.seed(buys, make_dataframe(spark, "sells"))
    return ledgers


def get_shuffle_keys(df):
    return re.findall(
        r"hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan(df))
    )


def generate_rows(spark, table_name, start, end, **values):
    """Generate input rows with IDs in ``[start, end)``, by default one share each across 100 accounts."""
    values = {
        "trade_id": col("id"),
        "import_id": col("id"),
        "account_id": col("id") % 100,
        **values,
    }
    values = {"asset": "A", "side": "buy", "quantity": 1, "unit_price": 1, **values}
    columns = (
        lit(values.get(name)).cast(data_type).alias(name)
        for name, data_type in INPUT_SCHEMAS[table_name].items()
    )
    return spark.range(start, end).select(*columns)


def count_scanned_rows(spark, action):
    """Run ``action`` and return the total number of input records read by its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        action()
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def test_posting_is_idempotent_and_does_not_rewrite_files(spark, ledgers, tmp_path):
    initial_files = set(tmp_path.glob("ledgers/*s/*/rows/*.parquet"))
    files_after_run = []
    for _ in range(2):
        effects = ledgers.effects(
            ledgers.post(make_dataframe(spark, "trade_imports", UPLOADS), TODAY)
        ).toArrow()
        assert collect_sorted(effects, "import_id", "side", "trade_id") == POSTED
        positions = collect_sorted(
            effects, "asset", "held_before", "cost_before", "held_after", "cost_after"
        )
        assert set(positions) == {("A", 3, 60, 4, 100), ("B", 0, 0, 0, 0)}
        files_after_run.append(set(tmp_path.glob("ledgers/*s/*/rows/*.parquet")))
    assert initial_files and initial_files < files_after_run[0] == files_after_run[1]
    sales = ledgers.ledger("sell").read()
    assert collect_sorted(sales, "trade_id", "booked_on", "note") == [
        (1, TODAY, None),
        (2, TODAY, None),
    ]


def test_interrupted_posting_resumes_after_catalog_entries_are_dropped(
    spark, ledgers, monkeypatch
):
    original_append = CatalogTable.append
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            CatalogTable,
            "append",
            lambda table, df: stop(original_append(table, df.filter("trade_id = 42"))),
        )
        ledgers.post(make_dataframe(spark, "trade_imports", UPLOADS), TODAY)
    for side in ("buy", "sell"):
        spark.sql(f"DROP TABLE {ledgers.ledger(side).name}")

    posted = ledgers.post(
        make_dataframe(spark, "trade_imports", UPLOADS + "\n1,1,sell,A,,1,1"), TODAY
    )
    assert collect_sorted(posted, "import_id", "side", "trade_id") == [
        (1, "sell", 3),
        *POSTED,
    ]
    assert collect_sorted(ledgers.ledger("buy").read(), "trade_id", "quantity") == [
        (40, 3),
        (41, 2),
        (42, 4),
    ]
    assert collect_sorted(ledgers.ledger("sell").read(), "trade_id", "quantity") == [
        (1, 5),
        (2, 1),
        (3, 1),
    ]


def test_incremental_posting_does_not_scan_existing_trades(spark, ledgers):
    ledgers.post(generate_rows(spark, "trade_imports", 0, 20_000), TODAY)
    assert (
        0
        < count_scanned_rows(
            spark,
            lambda: ledgers.post(
                generate_rows(spark, "trade_imports", 20_000, 20_003), TODAY
            ),
        )
        < 200
    )
    assert collect_sorted(ledgers.ledger("buy").read(), "trade_id") == [
        (trade_id,) for trade_id in range(40, 20_044)
    ]


def test_append_writes_one_file_per_bucket_regardless_of_shuffle_partitions(
    spark, ledgers
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sales = CatalogLedgers(session, ledgers.output, ledgers.prefix).ledger("sell")
    initial_file_count = len(sales.read().inputFiles())
    sales.append(generate_rows(session, "sells", 0, 1000))
    assert len(sales.read().inputFiles()) - initial_file_count == 8


def test_compaction_merges_files_keeps_readers_valid_and_retains_two_versions(
    spark, ledgers, tmp_path
):
    purchases = ledgers.ledger("buy")
    for start in (100, 600):
        purchases.append(generate_rows(spark, "buys", start, start + 500))
    pre_compaction_df = purchases.read()
    purchases.compact()
    assert (
        len(pre_compaction_df.inputFiles()) > 16
        and len(purchases.read().inputFiles()) == 8
    )
    assert (
        collect_sorted(pre_compaction_df, "trade_id")
        == collect_sorted(purchases.read(), "trade_id")
        == [(n,) for n in (40, *range(100, 1100))]
    )
    assert get_shuffle_keys(purchases.read().groupBy(*PER_ACCOUNT_KEYS).count()) == []
    purchases.compact()
    assert (
        len(list(tmp_path.glob("ledgers/buys/*"))) == 2 and ledgers.superseded() == []
    )


def test_compaction_loses_no_trades_on_interruption_or_concurrent_append(
    spark, ledgers, monkeypatch
):
    purchases = ledgers.ledger("buy")
    original_write = CatalogTable._write

    def write_and_append(*args):
        original_write(*args)
        purchases.append(generate_rows(spark, "buys", 41, 42))

    with monkeypatch.context() as patch, pytest.raises(ConcurrentWriteError):
        patch.setattr(CatalogTable, "_write", write_and_append)
        purchases.compact()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CatalogTable, "_lies_in", lambda table, versions: stop(None))
        purchases.compact()
    purchases.append(generate_rows(spark, "buys", 42, 43))
    spark.sql(f"DROP TABLE {purchases.name}")
    assert collect_sorted(purchases.read(), "trade_id") == [(40,), (41,), (42,)]


def test_cli_posts_trades_and_runs_year_end_close(spark, data_root, tmp_path, capsys):
    input_dir = str(data_root / "sf0.001")
    path_args = ["--input", input_dir, "--output", str(tmp_path)]
    main(
        [
            "post",
            "--prefix",
            "commanded_",
            "--compact",
            "--as-of",
            "2024-01-30",
            *path_args,
        ]
    )
    posted_count = (
        CatalogLedgers(spark, str(tmp_path))
        .journal.read()
        .filter("side = 'buy'")
        .count()
    )
    assert (
        posted_count
        and spark.table("commanded_buys").count()
        == ParquetTables(spark, input_dir)["buys"].count() + posted_count
    )
    main(["close-year", "2023", *path_args])
    assert capsys.readouterr().out.split() == [
        closed_books(spark, str(tmp_path), 2023).folder
    ]
