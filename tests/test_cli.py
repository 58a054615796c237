"""End-to-end CLI tests, from CSV import to reporting."""

import re
from pathlib import Path

import pytest

from kerbline.cli import main
from kerbline.plans.catalog import named_queries
from kerbline.schema import STAGING_COLUMNS
from tests.support import rows


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(named_queries())


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^### `(\w+)`", docs, re.MULTILINE) == list(named_queries())


def test_import_then_strict_load_then_lenient_load_then_report(spark, tmp_path, capsys):
    exports = tmp_path / "exports"
    target = str(tmp_path / "target")
    exports.mkdir()
    records = [
        STAGING_COLUMNS,
        rows.raw(1).values(),
        rows.raw(2, latitude="91").values(),
    ]
    (exports / "a.csv").write_text(
        "".join(f"{rows.format_csv_record(record)}\n" for record in records)
    )

    assert main(["import", "--exports", str(exports), "--target", target]) == 0
    assert main(["load-strict", "--data", target, "--target", target]) == 1
    assert "invalid_latitude" in capsys.readouterr().err
    assert main(["load", "--data", target, "--target", target]) == 0
    capsys.readouterr()
    assert main(["status", "--target", target]) == 0
    assert "last_source_key='2'" in capsys.readouterr().out
    output = str(tmp_path / "report")
    assert (
        main(["query", "requests_by_agency", "--data", target, "--output", output]) == 0
    )

    assert rows.to_tuples(spark.read.parquet(output)) == [("PARKS", "Parks Office", 1)]


def test_ad_hoc_sql_uses_same_text_matching_as_reports(spark, awkward, tmp_path):
    statement = """
        SELECT string(agency_name) AS name, count(*) AS requests
        FROM service_request JOIN agency USING (agency_code)
        GROUP BY agency_name
    """
    output = str(tmp_path / "result")
    assert main(["sql", statement, "--data", awkward, "--output", output]) == 0
    report_df = named_queries()["requests_by_agency"](spark, awkward).drop(
        "agency_code"
    )
    assert sorted(rows.to_tuples(spark.read.parquet(output))) == sorted(
        rows.to_tuples(report_df)
    )


def test_reading_streamed_table_merges_micro_batches(spark, tmp_path, capsys):
    inbox = str(tmp_path / "inbox")
    target = str(tmp_path / "target")
    for key in (1, 2):
        feed_df = rows.table(
            spark, "request_feed", [rows.make_arrival(key, "2026-01-01", key)]
        )
        feed_df.write.mode("append").parquet(inbox)
        assert (
            main(["stream", "daily_volume", "--inbox", inbox, "--target", target]) == 0
        )

    assert main(["sql", "SELECT * FROM daily_volume", "--data", target]) == 0
    assert "|2024-01-15|PARKS|2|" in capsys.readouterr().out.replace(" ", "")


def test_max_batches_below_one_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["load-strict", "--data", "in", "--target", "out", "--max-batches", "0"])
    assert "at least 1" in capsys.readouterr().err
