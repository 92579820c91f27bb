import pyarrow.parquet as pq
import pytest

from tallymart.cli import main
from tallymart.jobs import JOBS
from tallymart.sources import tables as t
from tallymart.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, run_sql_definition, collect_sorted
from tests.support.rows import (
    make_customer,
    append_to_landing,
    insert,
    make_order,
    make_product,
    write_landing,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = [
        line.split()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [words[0] for words in lines] == list(JOBS)
    assert all(words[-1].endswith(".") for words in lines)


def test_run_writes_full_result(sample, tmp_path):
    main(
        ["run", "top_customers", "--source", sample, "--output", str(tmp_path / "out")]
    )
    assert_same_rows(
        pq.read_table(tmp_path / "out"), run_sql_definition("top_customers", sample)
    )


def test_run_rejects_existing_output_directory(sample, tmp_path):
    with pytest.raises(SystemExit, match="already exists"):
        main(["run", "top_customers", "--source", sample, "--output", str(tmp_path)])


def test_report_job_rejects_target_option(sample, target):
    with pytest.raises(SystemExit, match="takes no --target"):
        main(["run", "top_customers", "--source", sample, "--target", target])


def test_load_applies_calendar_option_and_tables_lists_loaded_table(
    spark, empty, target, capsys
):
    leap_year_args = ["--calendar", "2024-01-01/2024-12-31"]
    main(["run", "dim_date", "--source", empty, "--target", target, *leap_year_args])
    assert Warehouse(spark, target).read(t.DIM_DATE).count() == 366

    capsys.readouterr()
    main(["tables", "--target", target])
    assert capsys.readouterr().out.split() == ["curated", "dim_date", "1"]


def test_run_exits_with_missing_table_names(tmp_path):
    with pytest.raises(SystemExit, match="raw_orders is missing"):
        main(["run", "landing_audit", "--source", str(tmp_path)])


def test_query_requires_loaded_warehouse(target):
    with pytest.raises(SystemExit, match="nothing has been loaded"):
        main(["query", "SELECT 1", "--target", target, "--role", "admin"])


def test_query_enforces_role_masking_and_table_access(inbox, target, capsys):
    source = write_landing(inbox, raw_customers=[make_customer("C1")])
    main(["run", "role_layer_access", "--source", source, "--target", target])
    main(
        [
            "query",
            "SELECT email FROM stg_customers",
            "--target",
            target,
            "--role",
            "admin",
        ]
    )
    assert "C1@example.org" in capsys.readouterr().out

    main(
        [
            "query",
            "SELECT email FROM dim_customer",
            "--target",
            target,
            "--role",
            "analyst",
        ]
    )
    assert "*****@example.org" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="`stg_customers` cannot be found"):
        main(
            [
                "query",
                "SELECT email FROM stg_customers",
                "--target",
                target,
                "--role",
                "analyst",
            ]
        )


def test_query_blocks_attempts_to_bypass_masking(spark, inbox, target):
    source = write_landing(inbox, raw_customers=[make_customer("C1")])
    main(["run", "dim_customer", "--source", source, "--target", target])
    raw_path = f"{source}/raw_customers.parquet"
    errors_by_query = {
        f"SELECT email FROM parquet.`{raw_path}`": "cannot be found",
        f"CREATE TEMPORARY VIEW mine USING parquet OPTIONS (path '{raw_path}')": "Syntax error",
        "SELECT (SELECT java_method('java.lang.System', 'getProperty', 'user.dir'))": "outside",
        f"SELECT TRANSFORM(1) USING 'ls {raw_path}'": "outside",
    }
    for sql, expected_error in errors_by_query.items():
        with pytest.raises(SystemExit, match=expected_error):
            main(["query", sql, "--target", target, "--role", "intern"])
    assert spark.sql(f"SELECT email FROM parquet.`{raw_path}`").count() == 1


def test_history_option_limits_inventory_planning_date_range(inbox, tmp_path):
    source = write_landing(
        inbox, raw_products=[make_product("P1")], raw_orders=[make_order("O1")]
    )
    for year, expected_count in {2025: 1, 2026: 0}.items():
        options = [
            "--history",
            f"{year}-01-01/{year}-12-31",
            "--output",
            f"{tmp_path}/{year}",
        ]
        main(["run", "order_quantity_recommendation", "--source", source, *options])
        assert pq.read_table(tmp_path / str(year)).num_rows == expected_count


def test_repaired_facts_can_be_exported(inbox, target, tmp_path):
    source = write_landing(
        inbox, raw_products=[make_product("P1")], raw_orders=[make_order("O1")]
    )
    main(["run", "full_load", "--source", source, "--target", target])
    append_to_landing(source, raw_customers=[make_customer("C1")])
    for job in ("stg_customers", "dim_customer"):
        main(["run", job, "--source", source, "--target", target])
    main(["repair", "--target", target])
    main(["export", str(tmp_path / "out"), "--target", target, "--role", "analyst"])
    (customer_key,) = pq.read_table(tmp_path / "out/dim_customer")[
        "dim_customer_key"
    ].to_pylist()
    assert set(
        pq.read_table(tmp_path / "out/fact_order")["customer_key"].to_pylist()
    ) == {customer_key}


def test_follow_merges_pending_changes_and_compact_preserves_them(
    spark, inbox, target, capsys
):
    source = write_landing(
        inbox,
        raw_orders=[make_order("O1")],
        order_changes=[insert(1, make_order("O2"))],
    )
    main(["follow", "orders", "--once", "--source", source, "--target", target])
    main(["compact", "--target", target])

    unused_paths = capsys.readouterr().out.split()
    orders_df = Warehouse(spark, target).read(t.STG_ORDERS)
    assert collect_sorted(orders_df, "order_id") == [("O1",), ("O2",)]
    assert sum("/staged/stg_orders/" in path for path in unused_paths) == 2
