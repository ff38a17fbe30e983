"""Stored tables: replaced whole, or appended to by batch."""

import pytest

from ridestack.plans import warehouse as wh_mod


def test_replace_append_and_tokens(spark):
    wh = wh_mod.new_warehouse(spark, "store-test")
    store = wh.store
    assert not store.exists("t")
    with pytest.raises(KeyError):
        store.read("t")
    store.replace("t", spark.createDataFrame([(1, "a")], "k int, v string"))
    before = store.read("t")
    store.replace("t", spark.createDataFrame([(2, "b")], "k int, v string"))
    assert [tuple(r) for r in store.read("t").collect()] == [(2, "b")]
    assert [tuple(r) for r in before.collect()] == [(1, "a")]  # its files are still there
    store.replace("t", spark.createDataFrame([("other columns",)], "w string"))
    assert store.read("t").columns == ["w"]
    schema = spark.createDataFrame([], "k int, v string").schema
    assert store.append("log", spark.createDataFrame([(3, "c", "extra")], "k int, v string, note string"), "it's = x", schema)
    assert store.append("log", spark.createDataFrame([(5, "e")], "k int, v string"), "y")
    assert store.append("log", spark.createDataFrame([(4, "d")], "k int, v string"), "it's = x") is None
    assert sorted(tuple(r) for r in store.read("log").collect()) == [(3, "c"), (5, "e")]


def test_a_new_session_reads_the_tables_by_name(spark):
    store = wh_mod.new_warehouse(spark, "store-test").store
    store.replace("t", spark.range(3))
    other = spark.newSession()
    other.sql(f"USE {store.database}")
    assert other.sql("SELECT count(*) FROM t").first()[0] == 3


def test_only_the_days_of_a_batch_are_compared(spark):
    days = [f"2021-09-{d:02} 23:59:59.999999" for d in range(1, 31)]
    stored = spark.createDataFrame([(d,) for d in days], "t string").selectExpr("CAST(t AS TIMESTAMP_NTZ) AS updated_at")
    for picked in ([], [3], [1, 2, 3], [1, 2, 5, 9, 10, 30], [None, 4]):
        batch = spark.createDataFrame([(d and f"2021-09-{d:02} 00:00:00",) for d in picked] or [(None,)], "t string").selectExpr(
            "CAST(t AS TIMESTAMP_NTZ) AS updated_at")
        got = sorted(r[0].day for r in wh_mod.stored_near(stored, batch).collect())
        assert got == [d for d in picked if d]


def test_empty_append_keeps_schema(spark):
    wh = wh_mod.new_warehouse(spark, "store-test")
    wh.store.append("e", spark.createDataFrame([], "k int, v string"), "t")
    assert wh.table("e").count() == 0
    assert wh.table("e").columns == ["k", "v"]


def test_warehouse_root_is_under_the_shared_folder(spark):
    root = wh_mod.shared_root(spark)
    wh = wh_mod.new_warehouse(spark, "where")
    assert wh.root.startswith(root)


def test_text_files_keep_texts_unchanged_in_one_file_per_source(spark):
    # Made-up broken lines with blanks at the ends, quotes, commas and line breaks.
    texts = [" blank at both ends ", "carriage\rreturn", "line\nbreak", 'quote ", comma', "back\\slash\\", "tab\t"]
    rows = [(f"{n % 2}_trip.json", n, text) for n, text in enumerate(texts)]
    store = wh_mod.new_warehouse(spark, "store-test").store
    frame = spark.createDataFrame(rows, "file string, line_number long, raw_text string").repartition(4)
    store.append("r", frame, "x", source="csv", files_by=["file"])
    stored = store.read("r")
    assert sorted(tuple(r) for r in stored.collect()) == sorted(rows)
    assert len(stored.inputFiles()) == 2
