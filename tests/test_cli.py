import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollbook import LoanBook, cli
from rollbook.jobs import JOBS
from rollbook.plans.upkeep.publishing import read_published
from rollbook.sources.extracts import MissingColumns
from rollbook.sources.schemas import REPORT_TABLES
from tests.books import add_file, day, make_snapshot_history, make_snapshot_row
from tests.comparing import collect_sorted_rows


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda *arguments: cli.main(["run", *map(str, arguments)])


def test_list_shows_all_jobs(capsys):
    cli.main(["list"])
    job_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    ]
    assert job_names == list(JOBS)


def test_describe_shows_job_description_and_options(capsys):
    cli.main(["describe", "default_spells"])
    description = capsys.readouterr().out
    assert (
        "probation period" in description
        and "probation_days=...  (default: 30)" in description
    )


def test_publishes_custom_month_with_settings_file(spark, run, book, tmp_path, output):
    folder = book(
        loan_snapshot=make_snapshot_history(1, "07-31", [0, 1, 40], deal_type_id=400)
    )
    settings_path = tmp_path / "bank.toml"
    settings_path.write_text("[scope]\ndeal_types = [400]")
    month_args = ("--month", "2026-08", "--cutoff", "2026-08-01")
    run(
        "publish_reports",
        "--input",
        folder,
        "--output",
        output,
        "--settings",
        settings_path,
        *month_args
    )
    cure_df = read_published(spark, output, "cure", day("08-01"))
    assert collect_sorted_rows(cure_df, "p2_bucket", "status") == [
        ("1-30", "Вход только в августе")
    ]


def test_publishes_from_catalog_tables_with_display_headings(spark, run, book, output):
    loan_book = LoanBook.from_folder(
        spark, book(loan_snapshot=make_snapshot_history(1, "04-30", [0, 1]))
    )
    loan_book.loan_snapshot.drop("loaded_at").createOrReplaceTempView("portfolio")
    for table in REPORT_TABLES[1:]:
        loan_book.table(table).createOrReplaceGlobalTempView(table)
    table_args = ("--database", "global_temp", "--table", "loan_snapshot=portfolio")
    run("publish_reports", *table_args, "--output", output, "--headings")
    inflow_df = read_published(spark, output, "inflow", day("05-01"))
    assert collect_sorted_rows(inflow_df, "Inflow Rate, %") == [(None,), (100,)]


def test_saves_result_as_csv_with_job_option(run, book, output):
    folder = book(
        loan_snapshot=[make_snapshot_row(1, "05-01", 20), make_snapshot_row(2, "05-01")]
    )
    save_args = ("--save", output, "--format", "csv")
    run("portfolio_at_risk", "--input", folder, "--option", "depths=[15]", *save_args)
    (file,) = Path(output).glob("*.csv")
    assert [row["par_15"] for row in csv.DictReader(file.read_text().splitlines())] == [
        "0.5"
    ]


def test_job_reads_historical_rows_from_archive(run, book, output, capsys):
    folder = book(loan_snapshot=make_snapshot_history(7, "05-01", [1, 2]))
    run("archive_by_loan", "--input", folder, "--output", output)
    add_file(folder, "loan_snapshot", [make_snapshot_row(7, "05-03")])
    run("delinquency_episodes", "--input", folder, "--archive", output)
    assert "|2026-05-01|2026-05-02|" in capsys.readouterr().out


def test_missing_column_raises_instead_of_reading_null(run, book):
    folder = book(loan_snapshot=[make_snapshot_row(1, "04-30")])
    (file,) = Path(folder).glob("loan_snapshot.parquet/*")
    pq.write_table(pq.read_table(file).drop_columns("dpd"), file)
    with pytest.raises(MissingColumns, match="dpd"):
        run("inflow_rate", "--input", folder)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (("cure_report", "--cutoff", "2026-04-01"), "Inconsistent settings"),
        (("cure_report", "--output", "somewhere"), "takes no output"),
        (("cure_report", "--settings", "/no/such.toml"), "No such file"),
        (("inflow_top_customers", "--option", "places=ten"), "must be a value like 10"),
        (
            ("expected_credit_loss", "--option", "assumptions={lifetime_months=6}"),
            "twelve months",
        ),
        (("stream_overdue_trend", "--archive", "somewhere"), "not an archive"),
        (("cure_report", "--database", "dwh"), "give either --input"),
        (("cure_report", "--table", "loans=dwh.loans"), "has no table loans"),
        (("inflow_rate", "--headings"), "takes no headings"),
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(
    monkeypatch, capsys, arguments, complaint
):
    monkeypatch.setattr(cli, "build_session", None)
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments, "--input", "anywhere"])
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize(
    ("job", "heading"),
    [
        ("cure_report", "Апрель: Порог DPD"),
        ("inflow_report", "Остаток ОД на 30.04.2026"),
    ],
)
def test_saves_report_with_display_headings(run, book, output, job, heading):
    folder = book(loan_snapshot=make_snapshot_history(1, "04-30", [0, 1]))
    run(job, "--input", folder, "--headings", "--save", output, "--format", "csv")
    header = next(
        csv.reader(min(Path(output).glob("*.csv")).read_text("utf-8").splitlines())
    )
    assert len(header) == 14 and header[0] == "Код сделки" and heading in header
