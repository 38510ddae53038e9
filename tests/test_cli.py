"""The command line runs the jobs on the active session."""

from __future__ import annotations

import pytest

from tarmac import cli
from tarmac.plans import cleaning, workflow


def test_prepare_and_analyse_commands(spark, tiny, capsys):
    clean = cli.main(["prepare", "--tables", tiny, "--rows", "1"])
    assert clean.count() > 0
    weekday = cli.main(["analyse", "--tables", tiny, "--rows", "7"])
    assert weekday.count() == 7
    assert "Monday" in capsys.readouterr().out


def test_steps_of_a_run_share_one_clean_table(spark, tiny, tmp_path, monkeypatch):
    few = workflow.clf.BoostingSettings(max_iter=2, max_depth=3)
    train = workflow.train_run
    monkeypatch.setattr(workflow, "train_run", lambda spark, out: train(spark, out, few))
    csv = cleaning.export_files(spark, tiny, str(tmp_path / "exports"))
    run = ["--run", str(tmp_path / "run")]
    clean = cli.main(["prepare", "--csv", csv, *run]).count()
    monkeypatch.setattr(workflow, "run_prepare", None)  # cleaning again would fail
    assert cli.main(["analyse", *run]).count() == 7
    metrics = cli.main(["train", *run]).first()
    assert metrics.n_train + metrics.n_test == clean
    assert cli.main(["produce", *run]).count() == cli.main(["consume", *run]).count() == clean


@pytest.mark.parametrize("args", [["prepare", "--csv", "x"], ["analyse"], ["train", "--tables", "x", "--run", "y"]])
def test_incomplete_arguments_are_rejected(args):
    with pytest.raises(SystemExit):
        cli.parse(args)


def test_unknown_command_is_rejected():
    with pytest.raises(SystemExit):
        cli.parse(["nonsense", "--tables", "/nowhere"])
