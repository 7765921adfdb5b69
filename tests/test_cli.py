"""Tests for the command-line interface. The log lines and database credentials are synthetic."""

import json

import pytest

from shoptrail.cli import build_parser, main
from shoptrail.functions.timestamps import HOUR, MILLISECOND, MINUTE
from shoptrail.operators.windows import SlidingWindows
from tests.rows import START_EPOCH_SECOND

pytestmark = pytest.mark.usefixtures("spark")


def read_stdout_rows(capsys):
    return [json.loads(line) for line in capsys.readouterr().out.splitlines()]


def test_job_options_are_derived_from_job_signature(tmp_path):
    db_config_path = tmp_path / "database.json"
    db_config_path.write_text(
        '{"url": "jdbc:mysql://db.example/shop", "name": "top", "properties": {"password": "none"}}'
    )
    command = f"job top_purchases logs --windows 2h/10m --disorder 40ms --database {db_config_path}"
    options = build_parser().parse_args(command.split())
    assert (options.top, options.disorder) == (3, 40 * MILLISECOND)
    assert options.windows == SlidingWindows(2 * HOUR, 10 * MINUTE)
    assert repr(options.database) == "JdbcTable(name='top')"


@pytest.mark.parametrize(
    "command",
    ["job hot_items logs --disorder soon", "job hot_items logs --windows 7m/2m", "job"],
)
def test_rejects_invalid_arguments(command):
    with pytest.raises(SystemExit):
        build_parser().parse_args(command.split())


def test_job_output_table_can_be_compacted_and_shown(tmp_path, capsys):
    (tmp_path / "behavior.log").write_text(
        f"1,2,3,pv,{START_EPOCH_SECOND}\n007,2,3,pv,{START_EPOCH_SECOND}\n7,2,3,pv,{START_EPOCH_SECOND + 1}\n"
    )
    main(
        [
            "job",
            "unique_visitors",
            str(tmp_path / "behavior.log"),
            "--output",
            str(tmp_path),
            "--mode",
            "finish",
        ]
    )
    main(["compact", str(tmp_path / "visitors")])
    main(["show", str(tmp_path / "visitors")])
    assert read_stdout_rows(capsys) == [
        {"window_end": "2024-01-01T01:00:00.000Z", "uv": 2}
    ]


def test_reports_are_printed_in_time_order_with_label_prefix(tmp_path, capsys):
    (tmp_path / "behavior.log").write_text(
        f"1,9,3,pv,{START_EPOCH_SECOND + 3600}\n1,8,3,pv,{START_EPOCH_SECOND}\n"
    )
    main(
        ["job", "hot_items_report", str(tmp_path), "--windows", "1h", "--label", "shop"]
    )
    assert capsys.readouterr().out.splitlines() == [
        "shop leaderboards> time: 2024-01-01 01:00:00",
        "shop leaderboards> No1:  item_id=8  views=1",
        "shop leaderboards> time: 2024-01-01 02:00:00",
        "shop leaderboards> No1:  item_id=9  views=1",
    ]


def test_query_prints_result_rows(stored_logs, capsys):
    main(["query", "pay_delay_quantiles", stored_logs])
    assert list(read_stdout_rows(capsys)[0]) == [
        "day",
        "paid_orders",
        "p50",
        "p90",
        "p99",
    ]
