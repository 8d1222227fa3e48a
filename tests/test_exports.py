"""Tests for reading exports in the formats external systems produce. All payment data is synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.rows import utc_time, column, collect_dicts, make_df, collect_by_key
from tests.support.work import count_spark_jobs
from tillwatch.features.tables import BASE, build_features
from tillwatch.plans.feature_tables import (
    read_build_summary,
    read_payments,
    store_features,
)
from tillwatch.plans.importing import (
    Export,
    import_exports,
    import_unknown_exports,
    read_imported_times,
)
from tillwatch.plans.thresholds import optimize_precision, report_business_impact
from tillwatch.plans.validation import validate_out_of_time
from tillwatch.schema import DECISION, ID, LABEL, PAYMENTS, SCORE, TIME
from tillwatch.sources.exports import AUTO_DETECT, ExportLayout
from tillwatch.sources.files import write_parquet
from tillwatch.sources.time_layouts import detect_times

ISO_LAYOUT = ExportLayout(time_pattern="yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
REORDERED_CSV = f"""risk.v2,price,{TIME},postcode,{LABEL},visits,{ID},buyer_email
1.0E-4,10.5,2024-08-01T10:00:00.25,01234,1,3,1,a@x.example
,20,2024-08-01T10:30:00,34000,0,,2,a@x.example
"""
MULTILINE_CSV = f"""{ID},{TIME},{LABEL},buyer_city
1,2024-08-01 10:00:00,1,"Two
Lines"
2,n/a,0,Izmir
3,2024-09-02 10:00:00,0,""
"""


def write_text_file(tmp_path, name, text):
    Path(tmp_path, name).write_text(text)
    return str(tmp_path / name)


def test_feature_build_accepts_any_column_order_file_extension_and_time_pattern(
    spark, tmp_path, folder
):
    features = collect_by_key(
        store_features(
            spark,
            write_text_file(tmp_path, "export.txt", REORDERED_CSV),
            folder,
            BASE,
            ISO_LAYOUT,
        )
    )
    assert features[1][TIME] == utc_time("2024-08-01 10:00:00.25")
    assert [features[1][name] for name in ("risk_v2", "postcode", "visits")] == [
        1e-4,
        "01234",
        3,
    ]
    assert (features[2]["email_amount_last_24h"], features[2]["card_type"]) == (
        10.5,
        None,
    )


def test_raises_when_no_timestamp_parses_or_required_column_is_missing(
    spark, tmp_path, folder
):
    with pytest.raises(ValueError, match="has a readable payment_date"):
        store_features(
            spark, write_text_file(tmp_path, "export.csv", REORDERED_CSV), folder
        )
    with pytest.raises(ValueError, match=f"lack these columns: {LABEL}$"):
        read_payments(spark, write_text_file(tmp_path, "bare.csv", f"{ID},{TIME}\n"))


def test_multiline_csv_requires_line_breaks_option(spark, tmp_path):
    export_path = write_text_file(tmp_path, "export", MULTILINE_CSV)
    split = validate_out_of_time(
        spark, export_path, layout=ExportLayout(line_breaks=True)
    ).first()
    assert (split["train_rows"], split["test_rows"], split["unreadable_rows"]) == (
        1,
        1,
        1,
    )
    with pytest.raises(Exception, match="MALFORMED"):
        validate_out_of_time(spark, export_path).collect()


def test_naive_timestamps_preserve_microseconds(spark, tmp_path, folder):
    timestamps = [datetime(2024, 9, 8, 0, 30, 0, 123456)] * 2
    ids = pa.array([1, 2], pa.int32())
    scores = pa.table(
        {SCORE: [0.9, 0.1], ID: ids, TIME: timestamps, LABEL: [1, 0], DECISION: [1, 1]}
    )
    pq.write_table(scores, path := str(tmp_path / "scores"))
    assert (
        column(optimize_precision(spark, path, folder).rows, TIME)
        == [utc_time("2024-09-08 00:30:00.123456")] * 2
    )
    assert sorted(
        row["fp"]
        for row in report_business_impact(
            spark, path, f"{folder}/predictions"
        ).collect()
    ) == [0, 1]


def test_exports_with_different_schemas_are_merged_into_one_table(
    spark, tmp_path, folder
):
    exports = [
        Export(
            write_text_file(
                tmp_path,
                "a.txt",
                REORDERED_CSV.replace(",1,a@", ",7,a@").replace(",2,a@", ",8,a@"),
            ),
            ISO_LAYOUT,
        ),
        Export(
            write_text_file(tmp_path, "b", MULTILINE_CSV),
            ExportLayout(line_breaks=True),
        ),
    ]
    imported_df, report = import_exports(spark, exports, folder)
    assert imported_df.columns == [
        *PAYMENTS.names,
        "risk_v2",
        "postcode",
        "visits",
        "export_no",
    ]
    assert [
        (row["buyer_city"], row["visits"], row["export_no"])
        for _, row in sorted(collect_by_key(imported_df).items())
    ] == [
        ("Two\nLines", None, 1),
        ("", None, 1),
        (None, 3, 0),
        (None, None, 0),
    ]
    assert [export["unreadable_rows"] for export in report["exports"]] == [0, 1]
    assert spark.read.parquet(f"{folder}/unreadable").select(ID, TIME).collect() == [
        (2, "n/a")
    ]
    assert validate_out_of_time(spark, f"{folder}/payments").first()["train_rows"] == 3
    with pytest.raises(ValueError, match="no row of these exports"):
        import_exports(spark, [Export(exports[0].path)], f"{folder}-again")


def test_detects_timestamp_formats_from_strings(spark):
    cases = {
        "2024-09-08 00:30:00.5": ("plain", utc_time("2024-09-08 00:30:00.5")),
        "2024-02-29T23:59:59.123456": ("iso", utc_time("2024-02-29 23:59:59.123456")),
        "2024-06-01T01:00:00+03:00": ("iso_offset", utc_time("2024-05-31 22:00")),
        "2024-06-01 01:00:00.25-0130": (
            "iso_offset",
            utc_time("2024-06-01 02:30:00.25"),
        ),
        "2024-06-01T01:00:00Z": ("iso_offset", utc_time("2024-06-01 01:00")),
        "2024/06/07 08:00:00": ("year_slash", utc_time("2024-06-07 08:00")),
        "06.07.2024 08:00:00": ("day_first", utc_time("2024-07-06 08:00")),
    }
    unparseable = [
        None,
        "",
        "n/a",
        "31/06/2024 08:00:00",
        "2024-06-01T24:00:00",
        "2024-06-01T01:00:00+25:00",
    ]
    cases |= dict.fromkeys(
        [*unparseable, "01/01/0000 00:00:00", "2024-06-01 10:00:00\n"], (None, None)
    )
    parsed_df = detect_times(
        make_df(spark, "written string, at string", [(text, text) for text in cases]),
        "at",
        "layout",
    )
    assert {
        row["written"]: (row["layout"], row["at"]) for row in collect_dicts(parsed_df)
    } == cases


def test_each_export_uses_day_month_order_that_parses_most_rows(
    spark, tmp_path, folder
):
    dates_by_export = [
        ["06/07", "06/13", "06/14", "13/06"],
        ["06/07", "06/13", "13/06"],
        ["06/07"],
        [],
    ]
    header = f"{ID},{TIME},{LABEL},time_layout"
    paths = []
    for export_no, dates in enumerate(dates_by_export):
        lines = [
            f"{10 * export_no + n},{date}/2024 08:00:00,{n % 2},x"
            for n, date in enumerate(dates)
        ]
        paths.append(
            write_text_file(tmp_path, str(export_no), "\n".join([header, *lines]))
        )
    imported_df, report = import_unknown_exports(spark, paths, folder)

    assert [f"{time:%m-%d}" for time in column(imported_df, TIME)] == [
        "06-07",
        "06-13",
        "06-14",
        "07-06",
        "06-13",
        "07-06",
    ]
    assert set(column(imported_df, "time_layout")) == {"x"}
    assert [tuple(export.values()) for export in report["exports"]] == [
        (0, 4, 2, 3, 1, {"month_first": 3}),
        (1, 3, 1, 2, 1, {"day_first": 2}),
        (2, 1, 0, 1, 0, {"day_first": 1}),
    ]
    assert column(spark.read.parquet(f"{folder}/unreadable"), TIME) == [
        "13/06/2024 08:00:00",
        "06/13/2024 08:00:00",
    ]
    assert column(read_imported_times(spark, folder), "unreadable_rows") == [1] * 7 + [
        0
    ]
    assert (
        validate_out_of_time(spark, f"{folder}/payments", "2024-07-01").first()[
            "test_rows"
        ]
        == 2
    )
    assert (
        validate_out_of_time(spark, paths[0], layout=ExportLayout(AUTO_DETECT)).first()[
            "train_rows"
        ]
        == 3
    )


def test_feature_build_reports_dropped_rows_without_extra_job(
    spark, awkward_dir, folder, caplog
):
    path = f"{awkward_dir}/payments.parquet"
    jobs_with_report = count_spark_jobs(
        spark, lambda: store_features(spark, path, f"{folder}/reported", BASE)
    )
    baseline_jobs = count_spark_jobs(
        spark,
        lambda: write_parquet(
            build_features(read_payments(spark, path), BASE), f"{folder}/plain"
        ),
    )
    assert 0 < jobs_with_report <= baseline_jobs
    summary = read_build_summary(spark, f"{folder}/reported")
    stored_df = spark.read.parquet(f"{folder}/reported")
    assert (summary["payments"], summary["frauds"]) == (
        stored_df.count(),
        sum(column(stored_df, LABEL)),
    )
    assert summary["unreadable_rows"] == 12 and "12 rows" in caplog.text
