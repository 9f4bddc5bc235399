"""Tests for raw export ingestion. All input lines, including malformed ones, are synthetic."""

import random
from posixpath import basename

import pytest

from tests.support import make_large_scale_session, collect_sorted_rows
from tillcast.frames import create_local_df
from tillcast.plans.ingest import ingest_exports
from tillcast.plans.panels import build_panel_from_exports
from tillcast.schema import EXPORT_TYPES
from tillcast.sources.exports import (
    HEADER,
    accepted,
    build_file_report,
    get_quarantined_lines,
    read_export_lines,
)
from tillcast.sources.replay import LINE_END, restore_exports
from tillcast.sources.tables import read_table
from tillcast.streaming.ingest import ExportIngestion
from tillcast.streaming.running import run


def line(**fields):
    raw_fields = {
        "household_key": "1",
        "day_no": "600",
        "commodity_desc": "EGGS",
        **fields,
    }
    return ",".join(raw_fields.get(name, "") for name in EXPORT_TYPES)


VALID_LINES = {
    line(household_key='"2"', net_spend_amt="-3.20"): (2, "EGGS", -3.2),
    line(household_key="3", commodity_desc='"12"" PIZZA, NA,"'): (
        3,
        '12" PIZZA, NA,',
        None,
    ),
    line(household_key="4", commodity_desc=" na ", net_spend_amt='"NaN"'): (
        4,
        " na ",
        None,
    ),
    line(household_key="5", commodity_desc='""', net_spend_amt="NA"): (5, None, None),
    line(household_key="NaN", commodity_desc='"NA"'): (None, None, None),
}
MALFORMED_LINES = {
    line(commodity_desc='"unclosed'): "bad_shape",
    line(commodity_desc='stray"quote'): "bad_shape",
    line() + ",extra": "bad_shape",
    line()[:9]: "bad_shape",
    **dict.fromkeys(["   ", "\t", "\x00\x00\x00", "x"], "bad_shape"),
    HEADER: "bad_number",
    line(net_spend_amt="$3.20"): "bad_number",
    line(net_spend_amt='"4,75"'): "bad_number",
    line(net_spend_amt="1e3"): "bad_number",
    line(net_spend_amt="9" * 400): "bad_number",
    line(day_no="611.5"): "bad_number",
    line(day_no=str(2**31)): "bad_number",
    line(household_key=str(2**63)): "bad_number",
}


@pytest.fixture(params=["\n", "\r\n"], ids=["lf", "crlf"])
def raw_path(tmp_path, request):
    path = tmp_path / "export.csv"
    path.write_bytes(
        request.param.join([HEADER, *MALFORMED_LINES, "", *VALID_LINES]).encode()
    )
    return str(path)


def test_malformed_lines_are_quarantined_without_affecting_valid_lines(
    spark, raw_path, tmp_path
):
    ingested_df = ingest_exports(spark, raw_path, str(tmp_path / "table"))
    columns = "household_key", "commodity_desc", "net_spend_amt"
    assert set(collect_sorted_rows(accepted(ingested_df), *columns)) == set(
        VALID_LINES.values()
    )
    quarantined_rows = get_quarantined_lines(ingested_df).collect()
    assert {row.raw_text: row.reason for row in quarantined_rows} == MALFORMED_LINES
    assert all(row.source_file.endswith("export.csv") for row in quarantined_rows)


def test_ingestion_is_idempotent(spark, raw_path, tmp_path):
    ingest_exports(spark, raw_path, str(tmp_path / "table"))
    report = build_file_report(ingest_exports(spark, raw_path, str(tmp_path / "table")))
    assert collect_sorted_rows(report, "n_accepted", "n_rejected") == [
        (len(VALID_LINES), len(MALFORMED_LINES))
    ]


@pytest.fixture
def mixed_exports(tmp_path):
    reordered_header = '\ufeffBASKET_ID,"Household_Key",NOTE,DAY,COMMODITY_DESC,DAY'
    files = {
        "swapped": f"{reordered_header}\n7,1,x,600,EGGS,?\n \n",
        "wider": f"{HEADER},till\n{line(household_key='2')},5\n{line()}\n{HEADER},till\n",
        "bare": f"{HEADER}\n",
        "lacking": "household_key,day\n3,600\n",
        "broken": f'"{HEADER}\n{line()}\n',
    }
    (tmp_path / "raw").mkdir()
    for name, text in files.items():
        (tmp_path / "raw" / name).write_text(text)
    return str(tmp_path / "raw")


@pytest.mark.parametrize("mode", ["batch", "stream"])
def test_each_file_is_parsed_with_its_own_header(spark, mixed_exports, tmp_path, mode):
    if mode == "batch":
        ingested_df = ingest_exports(
            spark, mixed_exports, f"{tmp_path}/table", skip_refused=True
        )
    else:
        job = ExportIngestion(spark, f"{tmp_path}/table", skip_refused=True)
        run(job, read_export_lines(spark.readStream, mixed_exports))
        ingested_df = job.ingested()
    columns = "household_key", "basket_id", "day_no", "commodity_desc"
    assert set(collect_sorted_rows(accepted(ingested_df), *columns)) == {
        (1, 7, 600, "EGGS"),
        (2, None, 600, "EGGS"),
    }
    assert {
        basename(row[0]): row[1:] for row in build_file_report(ingested_df).collect()
    } == {
        "swapped": (None, 1, 1),
        "wider": (None, 1, 2),
        "bare": (None, 0, 0),
        "lacking": ("missing columns: basket_id, commodity_desc", 0, 0),
        "broken": ("malformed header", 0, 0),
    }


@pytest.mark.parametrize("job", [ingest_exports, build_panel_from_exports])
def test_missing_column_fails_job_before_writing(spark, mixed_exports, tmp_path, job):
    with pytest.raises(
        ValueError, match="lacking: missing columns: basket_id, commodity_desc"
    ):
        job(spark, f"{mixed_exports}/lacking", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_panel_job_logs_malformed_line_count(spark, raw_path, tmp_path, caplog):
    build_panel_from_exports(spark, raw_path, f"{tmp_path}/panel")
    assert f"{len(MALFORMED_LINES)} malformed lines" in caplog.text


def test_header_applies_to_every_input_split_of_large_file(spark, tmp_path):
    session = make_large_scale_session(spark)
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    header = "commodity_desc,day,basket_id,household_key"
    lines = [header, *(f"HOLIDAY,1,2,{n}" for n in range(900))]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    ingested_df = ingest_exports(session, f"{tmp_path}/export.csv", f"{tmp_path}/table")
    sorted_rows = accepted(ingested_df).orderBy("line_id").collect()
    assert [row.household_key for row in sorted_rows] == list(range(900))


def test_ingested_table_reads_as_purchase_log_in_file_order(spark, raw_path, tmp_path):
    ingest_exports(spark, raw_path, str(tmp_path / "table"))
    log_df = read_table(spark, str(tmp_path / "table")).orderBy("line_id")
    assert [row.household_key for row in log_df.collect()] == [2, 3, 4, 5, None]


def random_text_field(rng):
    """Return a random CSV text field, quoted or unquoted, and its expected parsed value."""
    tokens = [
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "\r",
        "\x00",
        "\x1f",
        "#",
        "NA",
        "N",
        "\ufeff",
        "😀",
        "a",
    ]
    text = "".join(rng.choices(tokens, k=rng.randrange(5)))
    is_quoted = '"' in text or "," in text or rng.random() < 0.3
    raw_field = '"' + text.replace('"', '""') + '"' if is_quoted else text
    return raw_field, None if text in ("", "NA", "NaN") else text


def test_random_text_round_trips_through_export_file(spark, tmp_path):
    rng = random.Random(1)
    text_columns = "department", "commodity_desc", "kid_category_desc"
    archive, expected = [], []
    for key in range(20_000):
        raw_fields, values = zip(*(random_text_field(rng) for _ in text_columns))
        archive.append(
            (
                1,
                key + 2,
                line(household_key=str(key), **dict(zip(text_columns, raw_fields))),
            )
        )
        expected.append((key, *values))
    archive = create_local_df(
        spark, archive, "file_id bigint, line_no bigint, line_text string"
    )
    raw_path = restore_exports(archive, f"{tmp_path}/raw")
    ingested_df = ingest_exports(spark, raw_path, f"{tmp_path}/table", LINE_END)
    assert (
        collect_sorted_rows(accepted(ingested_df), "household_key", *text_columns)
        == expected
    )
