"""End-to-end CLI tests using synthetic exports and members."""

import pytest

from chattally.cli import main
from chattally.jobs.count_tables import CountTables
from chattally.plans.catalog import all_queries
from tests.support import collect_sorted_rows

EXPORT_CSV = """\
Date,Channel,ServerID,ServerName,UserID,Message,Attachments
2023-12-31T23:30:00-02:00,general,900,Attic,1,"The cat,
the hat",
2024-03-01,general,900,Attic,1,cat,
2023-05-05 10:00:00,general,900,Attic,2,dog,
too,short
"""


@pytest.fixture
def chattally(spark, tmp_path, capsys):
    """Provide a CLI runner that sets the path options in `using` and parses the printed table."""
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "one.csv").write_text(EXPORT_CSV)
    (tmp_path / "stop-words").write_text("the\n")
    (tmp_path / "former-members").write_text("header\n1;one;Nick;;\n2;two;;;\n")
    (tmp_path / "members").write_text("header\n1;one;Nick;;\n")

    def run_command(*args, using):
        main([*args, *(f"--{name}={tmp_path / name}" for name in using.split())])
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.strip("|").split("|")] for line in lines[1:]
        ]

    return run_command


def test_run_builds_dashboard_from_exports(chattally):
    output_rows = chattally(
        "run", using="exports log tables progress stop-words members"
    )
    assert output_rows[:8] == [
        ["top_words", "1", "cat", "2"],
        ["top_words", "2", "dog", "1"],
        ["top_words", "3", "hat", "1"],
        ["top_users", "1", "Nick", "2"],
        ["top_users", "2", "2", "1"],
        ["year_activity", "1", "2024-01", "1"],
        ["year_activity", "2", "2024-02", "0"],
        ["year_activity", "3", "2024-03", "1"],
    ]
    previous_year_rows = chattally("dashboard", "--year=2023", using="tables members")
    assert ["year_activity", "5", "2023-05", "1"] in previous_year_rows
    assert previous_year_rows[-2:] == [["2023", "1", "false"], ["2024", "2", "true"]]
    total = chattally(
        "sql", "SELECT sum(count) FROM user_counts", using="tables members"
    )
    assert total == [["3"]]


@pytest.mark.parametrize(
    "options", [[], ["--independent"]], ids=["together", "independent"]
)
def test_count_rerun_processes_only_new_entries(chattally, store, options):
    for _ in range(2):
        chattally("publish", "--again", using="exports log tables")
        chattally("count", *options, using="log tables progress stop-words")
    assert collect_sorted_rows(CountTables(store)["user"].read()) == [
        ("1", 4),
        ("2", 2),
    ]


def test_repair_and_erase_update_counts_from_archive(chattally, store):
    chattally("watch", using="exports log tables progress")
    chattally("archive", using="log tables progress")
    assert len(chattally("repair", using="tables stop-words")) == 8
    chattally("erase", using="tables stop-words former-members members")
    assert collect_sorted_rows(CountTables(store)["word"].read()) == [
        ("cat", 2),
        ("hat", 1),
    ]


def test_monitor_consumes_published_log(chattally):
    chattally("publish", using="exports log tables")
    output_rows = chattally("monitor", "late-messages", using="log tables progress")
    assert sorted(output_rows) == [
        ["2023-05", "1", "0"],
        ["2024-01", "1", "0"],
        ["2024-03", "1", "0"],
    ]


def test_republished_archive_matches_original_counts_when_deduplicated(
    chattally, store
):
    for _ in range(2):
        chattally("merge-exports", using="exports tables")
        chattally("republish", using="tables log")
    chattally("count-users", "deduplicated", using="log tables progress")
    assert collect_sorted_rows(CountTables(store)["user"].read()) == [
        ("1", 2),
        ("2", 1),
    ]
    cutover_rows = chattally(
        "hand-over", "--cutover=2024-02-01", using="log tables progress"
    )
    assert sorted(cutover_rows) == [["1", "1", "3"], ["2", "1", "1"]]


def test_queries_read_stored_tables_in_place(chattally, store):
    chattally("merge-exports", using="exports tables")
    chattally("compact", using="tables")
    assert chattally("load-members", using="tables members") == [["inserted", "1"]]
    chattally("load-stop-words", using="tables stop-words")
    data_option = f"--data={store.folder.path}"
    assert chattally("query", "top_users", data_option, using="")[0] == [
        "1",
        "1",
        "Nick",
        "2",
    ]
    assert len(chattally("query", "top_words", data_option, using="")) == 3


def test_published_exports_pass_audit(chattally):
    chattally("publish", using="exports log tables")
    ((_file, *audit_values),) = chattally("audit", using="exports log")
    assert audit_values == ["3", "3", "NULL"]
    assert chattally("recover", using="tables") == []


def test_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()
    assert descriptions["top_words"] == "The ten most used words."


def test_dashboard_exits_with_error_when_tables_are_missing(chattally):
    with pytest.raises(SystemExit, match="no word count table"):
        chattally("dashboard", using="tables members")


def test_runs_query_by_name(spark, chattally, awkward_dir, tmp_path):
    chattally("query", "top_users", f"--data={awkward_dir}", using="out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
