"""The command-line runner finds every query and writes results as table versions."""

from __future__ import annotations

import os

from ledgerlake.__main__ import main
from ledgerlake.jobs import job, names


def test_every_name_resolves():
    assert len(names()) == len(set(names())) >= 64
    for name in names():
        assert callable(job(name))


def test_cli_writes_a_new_version(spark, small_dir, out_dir):
    main(["observed_calendar", small_dir, "--out", out_dir])
    main(["observed_calendar", small_dir, "--out", out_dir])
    versions = os.listdir(os.path.join(out_dir, "observed_calendar"))
    assert len(versions) == 2 and all(v.startswith("version=") for v in versions)
