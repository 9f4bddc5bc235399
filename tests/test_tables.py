"""Tests for CSV and Parquet reads and writes. All file contents are synthetic."""

import gzip
import random

import pytest

from tests.support import read_csv_lines, collect_sorted_rows
from tillcast.frames import create_local_df
from tillcast.operators.features import get_first_non_null_attributes
from tillcast.session import use_default_settings
from tillcast.sources.tables import read_table, write_csv, write_parquet

EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "NaN",
    '"',
    '""',
    ",",
    "\\",
    '\\"',
    "#",
    "\n",
    "\r",
    "\r\n",
    "\t",
]
EDGE_CASE_STRINGS += ["\x00", "\ufeff", "ｚ😀"]


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    rng = random.Random(3)
    texts = [
        None,
        *EDGE_CASE_STRINGS,
        *("".join(rng.choices([*EDGE_CASE_STRINGS, "a"], k=4)) for _ in range(500)),
    ]
    amounts = [None, 0.1 + 0.2, -1e-300, 1.7e308]
    rows = [(2**63 - 1 - i, text, amounts[i % 4], text) for i, text in enumerate(texts)]
    schema = (
        "row_id bigint, age_desc string, avg_basket_spend double, income_desc string"
    )
    df = create_local_df(spark, rows, schema)
    path = str(tmp_path / "panel")
    assert collect_sorted_rows(write_csv(df, path)) == collect_sorted_rows(df)
    assert read_table(spark, path).dtypes == df.dtypes
    assert collect_sorted_rows(read_table(spark, path)) == collect_sorted_rows(df)


def test_rerun_overwrites_output(spark, tmp_path):
    write_csv(spark.range(100), str(tmp_path / "out"))
    write_csv(spark.range(2), str(tmp_path / "out"))
    assert read_csv_lines(tmp_path / "out") == ("id", ["0", "1"])


@pytest.mark.parametrize("write", [write_csv, write_parquet])
def test_does_not_overwrite_unrelated_files(spark, tmp_path, write):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for path in (tmp_path, notes_path):
        with pytest.raises(ValueError, match="not the output of an earlier run"):
            write(spark.range(1), str(path))
    assert notes_path.read_text() == "keep me"


def test_does_not_overwrite_table_from_other_writer_or_format(spark, tmp_path):
    spark.range(3).write.csv(f"{tmp_path}/theirs")
    write_parquet(spark.range(3), f"{tmp_path}/ours")
    for name in ("theirs", "ours"):
        with pytest.raises(ValueError, match="not the output of an earlier run"):
            write_csv(spark.range(1), f"{tmp_path}/{name}")


def test_rerun_succeeds_after_interrupted_write(spark, tmp_path):
    (tmp_path / "_temporary" / "0").mkdir(parents=True)
    (tmp_path / "part-00000.csv").write_text("id\n7\n")
    assert collect_sorted_rows(write_csv(spark.range(1), str(tmp_path))) == [(0,)]


def test_does_not_overwrite_input_path(spark, tmp_path):
    input_df = write_parquet(spark.range(3), str(tmp_path / "a table"))
    with pytest.raises(ValueError, match="holds the input"):
        write_parquet(input_df.filter("id > 0"), str(tmp_path / "a table"))
    assert input_df.count() == 3


def test_normalizes_column_names_of_external_panel(spark, tmp_path):
    path = tmp_path / "panel.csv.gz"
    csv_text = (
        '"household_key",numBaskets,week,eggPurchase_week0,AGE_DESC,avgSpendAmtPerBasket,Store\r\n'
        "7,12,Week of 704,1.0,NA,3.5,north\r\n"
        "8,NA,Week of 697,0.0,65+,,\r\n"
    )
    path.write_bytes(gzip.compress(csv_text.encode()))
    panel_df = read_table(spark, str(path))
    columns = (
        "household_key",
        "line_count",
        "week_of",
        "egg_week0",
        "age_desc",
        "avg_basket_spend",
    )
    assert collect_sorted_rows(panel_df, *columns, "Store") == [
        (7, 12, 704, 1, None, 3.5, "north"),
        (8, None, 697, 0, "65+", None, None),
    ]


def test_missing_line_ids_fall_back_to_file_order_across_partitions(spark, tmp_path):
    lines = [f"{i},{i // 70},{'NA' if i % 70 < 3 else i}" for i in range(2_000)]
    (tmp_path / "log.csv").write_text(
        "\n".join(["BASKET_ID,household_key,AGE_DESC", *lines])
    )
    with use_default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        log_df = read_table(spark, str(tmp_path / "log.csv"))
        assert log_df.rdd.getNumPartitions() > 10
        actual = collect_sorted_rows(
            get_first_non_null_attributes(log_df, attributes=["age_desc"])
        )
    assert actual == [(household, str(70 * household + 3)) for household in range(29)]


def test_invalid_numeric_value_raises_instead_of_casting_to_null(spark, tmp_path):
    (tmp_path / "panel.csv").write_text("household_key,line_count\n1,12.5\n")
    with pytest.raises(
        Exception, match="`line_count` must be of type bigint, not 12.5"
    ):
        read_table(spark, str(tmp_path / "panel.csv")).collect()
