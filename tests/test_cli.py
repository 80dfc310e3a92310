"""Test running jobs by name from the command line."""

import inspect
from datetime import timedelta

from slotdraw import OutputFolder, cli
from slotdraw.plans import funding
from tests.support import assert_same_table


def test_settles_csv_files_and_prints_ordered_report(spark, tmp_path, capsys):
    slots_path = tmp_path / "slots.csv"
    withdrawals_path = tmp_path / "withdrawals.csv"
    slots_path.write_bytes(
        b"account_id,balance_order,available_balance,status\r\n4,2,25,AVAILABLE\r\n4,1,10,AVAILABLE"
    )
    withdrawals_path.write_bytes(
        b"account_id,withdraw_order,withdraw_amount\r\n4,1,12.5"
    )
    cli.main(
        [
            "settle_csv_files",
            str(slots_path),
            str(withdrawals_path),
            "--ordered",
            "--arithmetic",
            "double",
        ]
    )
    messages = [
        line.split("|")[-2].strip()
        for line in capsys.readouterr().out.splitlines()
        if "Withdraw" in line
    ]
    assert messages == [
        "Withdraw 12.5 partially successful, 10.0 withdrawn, 2.5 remaining",
        "Withdraw 12.5 successful, 2.5 withdrawn",
    ]


def test_saves_result_under_job_name_when_job_writes_no_output(spark, odd, tmp_path):
    cli.main(["account_capacity", odd.folder, "--output-dir", str(tmp_path)])
    assert_same_table(
        OutputFolder(spark, tmp_path).latest("account_capacity"),
        odd.by_sql(funding.account_capacity),
    )


def test_parses_required_arguments_for_every_job():
    for name, job in cli.discover_jobs().items():
        parameters = inspect.signature(job).parameters.values()
        required = [
            param.name
            for param in parameters
            if param.default is param.empty and param.kind != param.VAR_KEYWORD
        ]
        parsed_args = vars(cli.build_parser().parse_args([name, *required[1:]]))
        assert all(parsed_args[param_name] == param_name for param_name in required[1:])


def test_passes_only_explicit_options_to_job():
    parsed_args = vars(
        cli.build_parser().parse_args(
            ["stream_settlement_with_topups", "in", "--more-to-come", "--max-lag", "90"]
        )
    )
    del parsed_args["job"]
    assert parsed_args == {
        "data_dir": "in",
        "more_to_come": True,
        "max_lag": timedelta(minutes=90),
    }
