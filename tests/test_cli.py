import pytest

from stratum.__main__ import main, resolve
from stratum.plans import taxi


def test_resolve_accepts_only_jobs():
    assert resolve("plans.taxi.hourly_revenue") is taxi.hourly_revenue
    with pytest.raises(SystemExit):
        resolve("os.system")
    with pytest.raises(SystemExit):
        resolve("plans.taxi.no_such_job")


def test_main_runs_one_job(spark, sf001, capsys):
    main(["plans.taxi.weekday_means", sf001, "--show", "0"])
    out = capsys.readouterr().out
    assert out.strip().endswith("rows: 7")
