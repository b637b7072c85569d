"""The command's exit status."""

import pytest

from casewise import __main__ as command


@pytest.mark.parametrize("overall, status", [("pass", 0), ("fail", 1), (None, 2)])
def test_exit_status(spark, monkeypatch, overall, status):
    def report(*_):
        if overall is None:
            raise ValueError("no runs, made for the test")
        return spark.createDataFrame([("freshness", overall)], "name string, status string")

    monkeypatch.setattr(command.jobs, "quality_report", report)
    assert command.main(["folder"]) == status


def test_wrong_arguments():
    assert command.main([]) == 2
