"""Tests for loading and validating a folder of CSV exports, using Python's CSV reader as the reference."""

import random

import pytest

from tests.awkward import to_csv_text
from tests.support import (
    read_archived_files,
    assert_matches_sql,
    assert_same_rows,
    column,
    expected_landing_rows,
    measure_peak_memory,
    measure_shuffle_write,
    collect_tuples,
    write_files,
)
from tillstar.errors import MissingColumnsError, MissingTableError
from tillstar.plans.landing import (
    EXPORT_FOLDER,
    REJECTED_TABLE,
    export_raw_to_csv,
    load_csv_to_raw,
    read_landing,
)
from tillstar.quality import crosscheck
from tillstar.quality.exports import (
    csv_header_audit,
    csv_ragged_records,
    resent_exports,
)
from tillstar.schema import RAW_COLUMNS, RAW_SCHEMA, RAW_TABLE
from tillstar.sources.stores import replace_table
from tillstar.sources.warehouse import Warehouse

HEADER = list(RAW_COLUMNS)


@pytest.fixture
def drop_folder(awkward, tmp_path):
    return write_files(tmp_path / "drop folder", read_archived_files(awkward))


def expected_rows_without_file_names(contents):
    return [row[1:] for row in expected_landing_rows(contents)]


def test_loads_sample_exports(spark, sample, tmp_path):
    contents = read_archived_files(sample)
    raw_df = load_csv_to_raw(spark, write_files(tmp_path, contents))
    assert raw_df.schema == RAW_SCHEMA
    assert_same_rows(raw_df, expected_rows_without_file_names(contents))


def test_each_file_is_parsed_with_its_own_header(
    spark, awkward, drop_folder, tmp_path, job_log
):
    expected = expected_rows_without_file_names(read_archived_files(awkward))
    assert_same_rows(load_csv_to_raw(spark, drop_folder, tmp_path), expected)
    assert dict(
        collect_tuples(
            Warehouse(spark, tmp_path)
            .read(REJECTED_TABLE)
            .select("file_name", "missing_columns")
        )
    ) == {
        "lacking.csv": "id,supplier_country",
        "wrong case.csv": "id",
        "repeating.csv": "",
        "empty.csv": ",".join(RAW_COLUMNS),
    }
    assert "lacking.csv lacks id,supplier_country" in job_log.text
    assert f"raw_sales: {len(expected)} rows" in job_log.text


def test_glob_loads_same_named_files_from_multiple_folders(spark, tmp_path):
    for day in ("1", "2"):
        write_files(
            tmp_path / f"day {day}",
            {"export.csv": to_csv_text(HEADER, [[day, "x" * 300]]), "empty.csv": ""},
        )
    assert column(
        load_csv_to_raw(spark, tmp_path / "day*" / "*.csv", tmp_path), "id"
    ) == ["1", "2"]
    assert column(Warehouse(spark, tmp_path).read(REJECTED_TABLE), "file_name") == [
        "day 1/empty.csv",
        "day 2/empty.csv",
    ]


def test_audits_can_read_drop_folder_directly(spark, awkward, drop_folder):
    assert_matches_sql(
        csv_header_audit(spark, drop_folder), awkward, crosscheck.HEADER_AUDIT
    )
    assert_matches_sql(
        csv_ragged_records(spark, drop_folder), awkward, crosscheck.RAGGED_RECORDS
    )


def test_parses_multiline_quoted_fields(spark, tmp_path):
    text = 'a line, "quoted"\r\n\n\\' * 1_000
    contents = {
        "long.csv": to_csv_text(
            HEADER, [["1", text, "x"], ["#2", text[:900], text], ["3"]], "\r\n"
        )
    }
    assert_same_rows(
        load_csv_to_raw(spark, write_files(tmp_path, contents)),
        expected_rows_without_file_names(contents),
    )


def test_special_characters_round_trip_in_any_column_with_mixed_line_endings(
    spark, tmp_path
):
    # NUL is excluded because Spark's parser drops it when it is adjacent to a quote.
    rng, characters = random.Random(0), [
        *'a,"\\# \t\r\n\x01\uffff\ufeff\u2028',
        "\r\n",
        "k25",
    ]

    def make_record():
        return [
            "".join(rng.choices(characters, k=rng.randrange(4)))
            for _ in range(rng.choice([2, 50, 50, 53]))
        ]

    def make_csv(header):
        lines = [header, *(make_record() for _ in range(300))]
        return "".join(
            to_csv_text(fields, [], rng.choice(["\n", "\r\n", "\r\n\r\n\n"]))
            for fields in lines
        )

    contents = {
        "usual.csv": make_csv(HEADER),
        "reversed.csv": make_csv(["note", *HEADER[::-1]]),
    }
    assert_same_rows(
        load_csv_to_raw(spark, write_files(tmp_path, contents)),
        expected_rows_without_file_names(contents),
    )


@pytest.mark.parametrize("description_length", [50, 3_500], ids=["1 MB", "35 MB"])
def test_quote_in_unquoted_field_is_literal_and_payload_is_not_shuffled(
    spark, tmp_path, description_length
):
    names = ['5" bowl' if i in (17, 9_000) else "lead" for i in range(10_000)]
    lines = "".join(
        f"{i},{name},{'x' * description_length}\n" for i, name in enumerate(names)
    )
    folder = write_files(
        tmp_path / "drop", {"sales.csv": to_csv_text(HEADER, []) + lines}
    )
    shuffle_records, _ = measure_shuffle_write(
        spark, lambda: load_csv_to_raw(spark, folder, tmp_path)
    )
    assert shuffle_records < 20
    raw_df = Warehouse(spark, tmp_path).read(RAW_TABLE).select(HEADER[:2])
    assert_same_rows(raw_df, [(str(i), name) for i, name in enumerate(names)])
    assert set(column(csv_ragged_records(spark, folder), "found_fields")) == {3}


def test_peak_memory_does_not_scale_with_files_per_task(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})

    def measure_load_memory(files_per_task):
        names = (
            f"{i}.csv"
            for i in range(files_per_task * spark.sparkContext.defaultParallelism)
        )
        folder = write_files(
            tmp_path / str(files_per_task),
            dict.fromkeys(names, to_csv_text(HEADER, [["1"]])),
        )
        return measure_peak_memory(spark, lambda: load_csv_to_raw(spark, folder))

    assert measure_load_memory(10) < 2 * measure_load_memory(1)


def test_malformed_file_does_not_affect_other_files(spark, tmp_path):
    # Synthetic, deliberately malformed CSV data.
    contents = {
        "good.csv": to_csv_text(HEADER, [["good"]] * 3),
        "unclosed.csv": to_csv_text(HEADER, [])
        + 'open,"never closed\n'
        + "2,plain\n" * 500,
        "endless record.csv": to_csv_text(HEADER, [["lost"], ["x"] * 50_000]),
        "only carriage returns.csv": to_csv_text(HEADER, [["x"] * 50] * 1_000, "\r"),
    }
    raw_df = load_csv_to_raw(spark, write_files(tmp_path / "drop", contents), tmp_path)
    assert column(raw_df, "id") == ["good", "good", "good", "open"]
    assert dict(
        collect_tuples(
            Warehouse(spark, tmp_path)
            .read(REJECTED_TABLE)
            .select("file_name", "problem")
        )
    ) == {
        "endless record.csv": "cannot be parsed",
        "only carriage returns.csv": "has no header",
    }


def test_hidden_files_are_rejected_and_strict_load_logs_every_rejection(
    spark, tmp_path, job_log
):
    contents = dict.fromkeys(
        ["a.csv", "_b.csv", ".c.csv"], to_csv_text(HEADER, [["1"]])
    )
    folder = write_files(
        tmp_path / "drop", contents | {f"odd {i}.csv": "note" for i in range(30)}
    )
    with pytest.raises(MissingColumnsError, match="all 32 refused exports"):
        load_csv_to_raw(spark, folder, strict=True)
    assert all(
        f"refused: {path.name} " in job_log.text
        for path in folder.iterdir()
        if path.name != "a.csv"
    )
    assert load_csv_to_raw(spark, folder, tmp_path).count() == 1
    assert column(Warehouse(spark, tmp_path).read(REJECTED_TABLE), "file_name")[:2] == [
        ".c.csv",
        "_b.csv",
    ]


def test_strict_load_fails_before_writing(spark, drop_folder, tmp_path):
    with pytest.raises(
        MissingColumnsError, match="lacking.csv lacks id,supplier_country"
    ):
        load_csv_to_raw(spark, drop_folder, tmp_path / "mart", strict=True)
    assert not (tmp_path / "mart").exists()


@pytest.mark.parametrize("source", ["misspelt", "no match*"])
def test_missing_drop_folder_raises(spark, tmp_path, source):
    with pytest.raises(MissingTableError, match="no drop folder"):
        load_csv_to_raw(spark, tmp_path / source)


def test_rerun_overwrites_raw_table(spark, tmp_path):
    folder = write_files(tmp_path / "drop", {})
    assert load_csv_to_raw(spark, folder, tmp_path, strict=True).count() == 0
    write_files(folder, {"one.csv": to_csv_text(HEADER, [["1"], ["1"]])})
    for _ in range(2):
        load_csv_to_raw(spark, folder, tmp_path, strict=True)
        assert Warehouse(spark, tmp_path).read(RAW_TABLE).count() == 2


def test_export_writes_standard_csv_and_overwrites_previous_export(
    spark, awkward, tmp_path
):
    export_raw_to_csv(spark, awkward, tmp_path)
    exported_df = export_raw_to_csv(spark, awkward, tmp_path)
    contents = {
        path.name: path.read_bytes().decode()
        for path in (tmp_path / EXPORT_FOLDER).rglob("*.csv")
    }
    assert exported_df.count() == read_landing(spark, awkward).count()
    assert_same_rows(exported_df, expected_rows_without_file_names(contents))


def test_detects_resent_export_regardless_of_row_and_column_order(spark, tmp_path):
    first_row = ["1", "a,b", *[""] * 48]
    second_row = ["2", *["x"] * 49]
    contents = {
        "a.csv": to_csv_text(HEADER, [first_row, second_row]),
        "b.csv": to_csv_text(HEADER[::-1], [second_row[::-1], first_row[::-1]], "\r\n"),
        "c.csv": to_csv_text(HEADER, [first_row, second_row, second_row]),
        "d.csv": to_csv_text(HEADER, [first_row, first_row]),
    }
    assert collect_tuples(resent_exports(spark, write_files(tmp_path, contents))) == [
        ("b.csv", "a.csv", 2)
    ]


def test_landing_table_with_missing_columns_is_rejected(spark, awkward, tmp_path):
    replace_table(
        read_landing(spark, awkward).drop("id", "sale_date"), tmp_path, RAW_TABLE
    )
    with pytest.raises(MissingColumnsError, match="id, sale_date"):
        read_landing(spark, tmp_path)
