"""End-to-end refresh tests, from CSV exports to reports, for each storage backend."""

import pytest

from tests.awkward import to_csv_text
from tests.support import (
    assert_same_rows,
    list_data_files,
    measure_peak_memory,
    stop_before_writing,
    write_files,
)
from tillstar.errors import ConfigurationError, MissingTableError, RowCountMismatchError
from tillstar.plans.refresh import ALL_TABLES, full_refresh, verify_mart
from tillstar.schema import FACT_TABLE, RAW_COLUMNS, RAW_TABLE
from tillstar.sources.database import in_process_database
from tillstar.sources.warehouse import Warehouse

MONTHS = [
    (0, 0, 0, 1, 0, 0.0, 0.0),
    (2025, 1, 1, 2, 3, 3.01, 1.5),
    (2025, 2, 5, 1, -1, -4.0, -4.0),
]


def make_sales_csv(*sales):
    leading_cols = ["sale_date", "sale_quantity", "sale_total_price", "product_name"]
    return to_csv_text(
        [*leading_cols, *(name for name in RAW_COLUMNS if name not in leading_cols)],
        list(sales),
    )


@pytest.fixture
def drop_folder(tmp_path):
    contents = {
        "january.csv": make_sales_csv(
            ["1/2/2025", "1", "1.005", "Bowl"], ["01/31/2025", "2.9", "2", "Lead"]
        ),
        "may.csv": make_sales_csv(
            ["5/4/2025", "-1", "-4", "Bowl"], ["5/4/25", "many", "$3", ""]
        ),
    }
    return write_files(tmp_path / "drop", contents)


@pytest.mark.parametrize("store", ["database", "catalog"])
def test_refresh_supports_database_and_catalog_targets(
    spark, drop_folder, store, job_log
):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS refreshed")
    target = in_process_database(spark) if store == "database" else "catalog:refreshed"
    assert_same_rows(full_refresh(spark, drop_folder, target), MONTHS)
    assert all(f"{table}: " in job_log.text for table in ALL_TABLES)


def test_landing_peak_memory_is_bounded_with_many_small_files(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})

    def measure_landing_memory(num_files):
        contents = {
            f"{index}.csv": make_sales_csv(["1/2/2025", "1", "2", "Bowl"])
            for index in range(num_files)
        }
        input_dir = write_files(tmp_path / str(num_files), contents)
        return measure_peak_memory(
            spark, lambda: full_refresh(spark, input_dir, stage="landing")
        )

    parallelism = spark.sparkContext.defaultParallelism
    assert measure_landing_memory(10 * parallelism) < 2 * measure_landing_memory(
        parallelism
    )


def test_restart_resumes_from_incomplete_stage(spark, drop_folder, tmp_path):
    with stop_before_writing(FACT_TABLE):
        full_refresh(spark, drop_folder, tmp_path)
    landing_files = list_data_files(tmp_path / RAW_TABLE)
    with pytest.raises(MissingTableError, match="dim_customers"):
        verify_mart(Warehouse(spark, tmp_path))

    with stop_before_writing(RAW_TABLE):
        full_refresh(spark, drop_folder, tmp_path, run_id="another run")

    assert_same_rows(full_refresh(spark, drop_folder, tmp_path), MONTHS)
    assert list_data_files(tmp_path / RAW_TABLE) == landing_files

    with stop_before_writing(RAW_TABLE):
        full_refresh(spark, drop_folder, tmp_path)


def test_stages_can_be_run_one_at_a_time(spark, drop_folder, tmp_path):
    assert full_refresh(spark, drop_folder, tmp_path, stage="landing").count() == 4
    assert not Warehouse(spark, tmp_path).exists(FACT_TABLE)
    assert full_refresh(spark, drop_folder, tmp_path, stage="star").count() == 4
    assert_same_rows(
        full_refresh(spark, drop_folder, tmp_path, stage="reports"), MONTHS
    )
    assert len(verify_mart(Warehouse(spark, tmp_path))) == 14

    write_files(drop_folder, {"june.csv": make_sales_csv(["6/1/2025"])})
    full_refresh(spark, drop_folder, tmp_path, stage="landing")
    with pytest.raises(RowCountMismatchError, match="fact_sales: 4 rows instead of 5"):
        verify_mart(Warehouse(spark, tmp_path))


def test_unknown_stage_is_rejected(spark, drop_folder):
    with pytest.raises(ConfigurationError, match="landing, star, reports"):
        full_refresh(spark, drop_folder, stage="cleanup")
